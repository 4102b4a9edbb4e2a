"""Extract the main text of web pages using per-host wrapper induction.

Each page's DOM tree is aligned with the most common tree of its host to assign a slot to each node.
Across the host's pages, slots with recurring text are treated as template, and slots with varying
text as content. Variation alone cannot distinguish an article from rotating ads or user comments,
so the wrapper also uses markup hints and restricts extraction to the region around the headline.

Each page is parsed once, and trees are aligned once per distinct shape. Only hashes and counts are
grouped by host, so a host with most of the pages does not cause task skew.
"""

from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    collect_list,
    count_distinct,
    get,
    inline,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from wardmetrics.llm.batches import map_batches, sanitize_utf8
from wardmetrics.llm.columns import left_join_by_key, unique_column_name
from wardmetrics.llm.dom import HEADING_TAGS, Tree, match_trees, parse_html
from wardmetrics.llm.storage import materialize
from wardmetrics.llm.url_filter import url_host

# HTML tags and class, id or role tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar
    sponsor sponsored subscribe""".split()
)

_PAGE_SCHEMA = """struct<shape: string, blocks: array<struct<node: int, text: string>>,
    fields: array<struct<chars: long, value: long, node: int, linked: long>>>"""
_FIELD_ARROW_TYPE = pa.struct(
    {"chars": pa.int64(), "value": pa.int64(), "node": pa.int32(), "linked": pa.int64()}
)
_BLOCK_ARROW_TYPE = pa.struct({"node": pa.int32(), "text": pa.string()})
_PAGE_ARROW_TYPE = pa.struct(
    {
        "shape": pa.string(),
        "blocks": pa.list_(_BLOCK_ARROW_TYPE),
        "fields": pa.list_(_FIELD_ARROW_TYPE),
    }
)


@dataclass(frozen=True)
class WrapperInductionConfig:
    """Thresholds for classifying a slot as template, menu or article content.

    A text is recurring if it appears in the same slot on at least ``min_pages`` distinct pages. A
    slot is template if at least ``constant_share`` of its pages have recurring text in it. Without
    an ``article`` element, the article is the smallest region around the headline that contains at
    least ``body_share`` of the varying text.
    """

    min_pages: int = 3
    constant_share: float = 0.8
    menu_link_share: float = 0.5
    body_share: float = 0.3


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text) >> 1


def _parse_page(html: str) -> tuple:
    """Return a page's shape, its blocks, and each text node's length, hash and link text length."""
    tree, blocks = parse_html(html)
    text_parts = defaultdict(list)
    link_chars = defaultdict(int)
    for block in blocks:
        text_parts[block.node].append(block.text)
        link_chars[block.node] += block.linked
    node_texts = {node: "\n".join(parts) for node, parts in text_parts.items()}
    fields = [
        (len(text), _hash(text), node, link_chars[node])
        for node, text in node_texts.items()
    ]
    return tree.shape, [block[:2] for block in blocks], fields


def _slots(shape: str, reference_shape: str) -> list[int]:
    """Assign a slot ID to each node by aligning the tree with the reference tree.

    Matched nodes use the reference node's slot. Unmatched nodes use a hash of their parent's slot
    and their own tag and names.
    """
    tree = Tree(shape)
    matches = dict(match_trees(tree, Tree(reference_shape)))
    slots = []
    for idx, (parent, tag, names) in enumerate(tree.nodes):
        is_unmatched = idx not in matches
        slots.append(
            _hash(f"{slots[parent]} {tag} {sorted(names)}")
            if is_unmatched
            else matches[idx]
        )
    return slots


def _subtree_sums(tree: Tree, values: list[float]) -> list[float]:
    sums = list(values)
    for idx in range(len(sums) - 1, 0, -1):
        sums[tree.nodes[idx].parent] += sums[idx]
    return sums


def _propagate_flags(tree: Tree, flags: list[bool]) -> list[bool]:
    """Propagate each node's flag to all of its descendants."""
    flags = list(flags)
    for idx, node in enumerate(tree.nodes):
        flags[idx] |= flags[node.parent]
    return flags


def _flag_boilerplate(tree: Tree, weights: list[float]) -> list[bool]:
    """Flag the nodes that the markup identifies as boilerplate.

    A header inside an article is not boilerplate. Neither is a page container, which encloses an
    ``h1`` or ``main`` element and most of the varying text, regardless of its tag or names.
    """
    in_article = _propagate_flags(tree, [node.tag == "article" for node in tree.nodes])
    landmark_counts = _subtree_sums(
        tree, [node.tag in ("h1", "main") for node in tree.nodes]
    )
    subtree_weights = _subtree_sums(tree, weights)
    flags = []
    for idx, (_, tag, names) in enumerate(tree.nodes):
        is_page_header = "header" in {tag, *names} and not in_article[idx]
        is_container = (
            landmark_counts[idx] > 0 and 2 * subtree_weights[idx] > subtree_weights[0]
        )
        has_boilerplate_hint = (
            is_page_header or tag in BOILERPLATE_TAGS or bool(names & BOILERPLATE_NAMES)
        )
        flags.append(has_boilerplate_hint and not is_container)
    return _propagate_flags(tree, flags)


def _find_article_node(
    tree: Tree,
    candidates: list[int],
    weights: list[float],
    config: WrapperInductionConfig,
) -> int:
    """Return the index of the node that contains the article."""
    body_weights = _subtree_sums(
        tree, [w * (n.tag not in HEADING_TAGS) for n, w in zip(tree.nodes, weights)]
    )
    nodes_by_tag = defaultdict(list)
    for idx in candidates:
        nodes_by_tag[tree.nodes[idx].tag].append(idx)
    article_idx = max(nodes_by_tag["article"], key=body_weights.__getitem__, default=0)
    headlines = [idx for idx in nodes_by_tag["h1"] if weights[idx]]
    in_article = _propagate_flags(
        tree, [idx == article_idx for idx in range(len(body_weights))]
    )
    min_weight = config.body_share * body_weights[0]
    if article_idx and (
        body_weights[article_idx] >= min_weight
        or any(in_article[idx] for idx in headlines)
    ):
        return article_idx
    region_idx = next(iter(headlines + nodes_by_tag["main"]), 0)
    while body_weights[region_idx] < min_weight:
        region_idx = tree.nodes[region_idx].parent
    return region_idx


def _flag_content_nodes(
    shape: str, varying_slots: list[dict], config: WrapperInductionConfig
) -> list[bool]:
    """Flag the nodes of a shape that contain main text, given its varying slots."""
    tree = Tree(shape)
    indices = range(len(tree.nodes))
    slot_by_node = {slot["node"]: slot for slot in varying_slots}
    in_article = _propagate_flags(tree, [node.tag == "article" for node in tree.nodes])

    def get_weight(idx: int) -> float:
        tag = tree.nodes[idx].tag
        allows_links = (
            tag == "h1" or in_article[idx] and (tag == "p" or tag in HEADING_TAGS)
        )
        is_text = idx in slot_by_node and (
            allows_links or not slot_by_node[idx]["is_menu"]
        )
        return slot_by_node[idx]["chars"] if is_text else 0

    is_boilerplate = _flag_boilerplate(tree, list(map(get_weight, indices)))
    weights = [0 if is_boilerplate[idx] else get_weight(idx) for idx in indices]
    candidates = [idx for idx in indices if not is_boilerplate[idx]]
    region_idx = _find_article_node(tree, candidates, weights, config)
    in_region = _propagate_flags(tree, [idx == region_idx for idx in indices])
    return [in_region[idx] and weights[idx] > 0 for idx in indices]


def _align_layouts(parsed_pages: DataFrame) -> DataFrame:
    """Return each distinct (host, shape) pair with the slot IDs of its nodes."""

    def align_batch(rows: pa.Array) -> pa.Array:
        return pa.array(
            [_slots(*row.values()) for row in rows.to_pylist()], pa.list_(pa.int64())
        )

    layouts = materialize(parsed_pages.groupBy("layout", "host", "shape").count())
    reference_shape = max_by("shape", struct("count", "layout")).alias("model")
    slots = map_batches(align_batch, struct("shape", "model"), "array<long>").alias(
        "slots"
    )
    joined = layouts.join(
        materialize(layouts.groupBy("host").agg(reference_shape)), "host"
    )
    return materialize(joined.select("layout", "host", "shape", slots))


def _find_varying_slots(
    parsed_pages: DataFrame, node_slots: DataFrame, config: WrapperInductionConfig
) -> DataFrame:
    """Return non-template slots with their mean text length and whether they are mostly links.

    Pages are deduplicated by their longest text, so a republished article is not mistaken for
    template.
    """
    article_hash = array_max("fields")["value"].alias("article")
    fields = parsed_pages.select("layout", article_hash, "fields").select(
        "*", inline("fields")
    )
    value_counts = (
        fields.join(node_slots, ["layout", "node"])
        .groupBy("slot", "value", "chars")
        .agg(count_distinct("article").alias("pages"), F.max("linked").alias("linked"))
    )
    n_pages = col("pages")
    n_recurring = F.sum(when(n_pages >= config.min_pages, n_pages).otherwise(0))
    total_chars = F.sum(n_pages * col("chars"))
    link_chars = F.sum(n_pages * col("linked"))
    slot_stats = value_counts.groupBy("slot").agg(
        (n_recurring < config.constant_share * F.sum(n_pages)).alias("varies"),
        (link_chars > config.menu_link_share * total_chars).alias("is_menu"),
        (total_chars / F.sum(n_pages)).alias("chars"),
    )
    return materialize(slot_stats.filter("varies"))


def _induce_wrappers(
    parsed_pages: DataFrame, config: WrapperInductionConfig
) -> DataFrame:
    """Build a per-node content mask for each layout that has varying text."""

    def classify_batch(rows: pa.Array) -> pa.Array:
        masks = [_flag_content_nodes(*row.values(), config) for row in rows.to_pylist()]
        return pa.array(masks, pa.list_(pa.bool_()))

    layouts = _align_layouts(parsed_pages)
    node_slots = layouts.select(
        "layout", "host", posexplode("slots").alias("node", "slot")
    ).select("layout", "node", xxhash64("host", "slot").alias("slot"))
    varying_slots = (
        node_slots.join(_find_varying_slots(parsed_pages, node_slots, config), "slot")
        .groupBy("layout")
        .agg(collect_list(struct("node", "chars", "is_menu")).alias("varying"))
    )
    content_mask = map_batches(
        classify_batch, struct("shape", "varying"), "array<boolean>"
    )
    return materialize(
        layouts.join(varying_slots, "layout").select(
            "layout", content_mask.alias("content")
        )
    )


def extract_main_text(
    pages: DataFrame, config: WrapperInductionConfig = WrapperInductionConfig()
) -> DataFrame:
    """Replace ``html`` with a ``text`` column holding the article's blocks in order, one per line.

    The text is empty if the HTML is null or empty, or if the page has no article. A page that is
    the only one on its host, or whose ``url`` is null or has no host, has no template and is
    classified by its markup alone. Duplicate pages count once and get the same text. Long pages
    are not truncated.
    """

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(_parse_page, html_batch.to_pylist()), _PAGE_ARROW_TYPE)

    page_col_name = unique_column_name(pages, "page")
    page = col(page_col_name)
    pages = pages.withColumn(
        page_col_name, map_batches(parse_batch, sanitize_utf8("html"), _PAGE_SCHEMA)
    )
    pages = materialize(pages.drop("html"))

    hostname = url_host(col("url"))
    host_key = when(hostname != "", xxhash64(hostname)).otherwise(
        xxhash64(page["fields"])
    )
    layout_key = xxhash64(host_key, page["shape"])
    parsed_pages = pages.select(
        host_key.alias("host"),
        layout_key.alias("layout"),
        f"{page_col_name}.shape",
        f"{page_col_name}.fields",
    )
    pages_with_masks = left_join_by_key(
        pages, layout_key, _induce_wrappers(parsed_pages, config).toDF("key", "text")
    )
    content_blocks = F.filter(page["blocks"], lambda block: get("text", block["node"]))
    return pages_with_masks.withColumn(
        "text", array_join(content_blocks["text"], "\n")
    ).drop(page_col_name)
