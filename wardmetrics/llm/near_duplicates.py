"""Group near-duplicate documents and keep one of each group.

1. Documents with equal shingle sets are reduced to one representative.
2. Chosen-path trees over minwise signatures propose groups of candidates.
3. Overlapping groups are merged into neighbourhoods, so that a text is shipped about once.
4. Links are confirmed on full sets, in blocks of bounded size that report only spanning edges.
5. The edges' connected components are the groups.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardmetrics.llm.batches import map_batches, sanitize_utf8
from wardmetrics.llm.chosen_path import ForestConfig, find_candidate_groups
from wardmetrics.llm.columns import left_join_by_key, document_key
from wardmetrics.llm.components import connected_components, find_local_roots
from wardmetrics.llm.shingles import SUMMARY_SCHEMA, JaccardSimilarity
from wardmetrics.llm.storage import materialize


@dataclass(frozen=True)
class BlockingConfig:
    """How much one comparison holds on average. It affects the plan and never the result."""

    documents: int = 512
    shingles: int = 1 << 19

    def load(self, n_shingles: Column) -> Column:
        """The room that a document takes, in shingles."""
        return greatest(n_shingles, lit(max(1, self.shingles // self.documents)))

    def needed(self, load: Column) -> Column:
        """The number of blocks for a group of documents; an aggregate."""
        return least(ceil(F.sum(load) / self.shingles), F.count(load))


def _merge_overlapping_groups(groups: DataFrame) -> DataFrame:
    """Merge overlapping groups, each as a whole. One step cannot chain distant documents together.

    ``visits`` counts the groups that a document was in, which is highest for central documents.
    """
    groups = materialize(
        groups.groupBy("leader", "doc_id").agg(F.count("*").alias("visits"))
    )
    lowest = groups.groupBy("doc_id").agg(F.min("leader").alias("lowest"))
    merged = (
        groups.join(lowest, "doc_id")
        .groupBy("leader")
        .agg(F.min("lowest").alias("hood"))
    )
    members = groups.join(materialize(merged), "leader").groupBy("hood", "doc_id")
    return members.agg(F.sum("visits").alias("visits"))


def _verify_tiles(tiled: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Each document's ``root`` in its tile, and whether that connects it with the pivot."""

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        roots = find_local_roots(
            len(tile), *similarity.links(tile["text"].combine_chunks())
        )
        settled = np.isin(roots, roots[tile["is_pivot"].to_numpy()])
        found = [tile["hood"], tile["doc_id"], tile["doc_id"].take(roots), settled]
        return pa.table(found, ["hood", "doc_id", "root", "settled"])

    # Rows already partitioned by neighbourhood would otherwise stay so, a huge one in one task.
    spread = tiled.select("hood", "tile", "doc_id", "is_pivot", "text").repartition(
        "hood", "tile"
    )
    tiles = spread.groupBy("hood", "tile")
    return materialize(
        tiles.applyInArrow(link, "hood long, doc_id long, root long, settled boolean")
    )


def _block_id(count: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count))


def _build_cross_block_tiles(members: DataFrame, blocks: BlockingConfig) -> DataFrame:
    """Tiles that pair each block of unsettled documents with every block of its neighbourhood."""
    settled = col("settled")
    load = col("load")
    n_open = col("n_open")
    counts = members.groupBy("hood").agg(
        blocks.needed(when(~settled, load)).alias("n_open"),
        blocks.needed(when(settled, load)).alias("n_settled"),
    )
    own = when(settled, n_open + _block_id("n_settled")).otherwise(_block_id("n_open"))
    partners = sequence(
        lit(0), n_open + when(settled, 0).otherwise(col("n_settled")) - 1
    )
    tiles = transform(partners, lambda other: sort_array(array(own, other)))
    return members.join(materialize(counts.filter(n_open > 0)), "hood").withColumn(
        "tile", explode(tiles)
    )


def _build_verified_edges(
    members: DataFrame, similarity: JaccardSimilarity, blocks: BlockingConfig
) -> DataFrame:
    """Edges that connect exactly what the links within each neighbourhood connect.

    A large neighbourhood is cut into blocks, and its most central document joins each as a pivot.
    Documents connected with the pivot are settled: links among them add nothing. Only the others
    must meet every block, so a huge group of near copies costs in proportion to its size.
    """
    central = max_by("doc_id", struct("visits", "doc_id")).alias("pivot")
    hoods = members.groupBy("hood").agg(
        blocks.needed(col("load")).alias("n_blocks"), central
    )
    members = members.join(materialize(hoods), "hood")
    members = members.withColumn("is_pivot", col("doc_id") == col("pivot"))
    every_block = sequence(lit(0), col("n_blocks") - 1)
    tiles = when(col("is_pivot"), every_block).otherwise(array(_block_id("n_blocks")))
    found = _verify_tiles(members.withColumn("tile", explode(tiles)), similarity)

    outcome = found.groupBy("hood", "doc_id").agg(bool_or("settled").alias("settled"))
    divided = materialize(
        members.filter("n_blocks > 1").join(outcome, ["hood", "doc_id"])
    )
    if not divided.filter(~col("settled")).isEmpty():
        found = found.unionByName(
            _verify_tiles(_build_cross_block_tiles(divided, blocks), similarity)
        )
    return found.select("doc_id", "root")


def mark_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: ForestConfig = ForestConfig(),
    blocks: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, from each whole ``text``.

    The component is the smallest ``doc_id`` that links lead to, and that document is kept. No link
    is false, and no node or group is capped.

    A null, empty or blank text has no shingles and is linked with nothing. A row without an id
    cannot be named, so it is linked with nothing and kept, with a null component. Rows that share
    an id count as one document, which any of their texts can link.
    """
    doc_id = col("doc_id").cast("long")
    key = document_key("text")
    texts = docs.select(doc_id, key.alias("key"), sanitize_utf8("text").alias("text"))
    summary = map_batches(similarity.summarize, col("text"), SUMMARY_SCHEMA).alias(
        "summary"
    )
    summaries = materialize(
        texts.select("doc_id", "key", summary).select("doc_id", "key", "summary.*")
    )

    linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    signed = materialize(
        summaries.filter(linkable)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    groups = find_candidate_groups(
        signed.select("doc_id", "signature"), similarity.min_percent / 100, forest
    )
    loads = signed.select("doc_id", blocks.load(col("n_shingles")).alias("load"))
    members = materialize(_merge_overlapping_groups(groups).join(loads, "doc_id"))
    members = materialize(members.join(texts.drop("key"), "doc_id"))
    roots = connected_components(_build_verified_edges(members, similarity, blocks))

    components = signed.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "digest", coalesce("root", "doc_id").alias("root")
    )
    component = (
        when(linkable, col("root")).otherwise(col("doc_id")).alias("component_id")
    )
    findings = summaries.join(components, "digest", "left").select(
        "key", "n_shingles", component
    )
    marked = left_join_by_key(docs, key, materialize(findings.distinct()))
    return marked.withColumn("kept", doc_id.eqNullSafe(col("component_id")))
