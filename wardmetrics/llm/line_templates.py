"""Drop lines whose template recurs across documents, using only built-in Spark functions.

Lines are parsed like log messages with a fixed-depth tree (He et al., "Drain", 2017): the first
level is the token count and the following levels are the leading tokens. The original algorithm
merges lines into templates sequentially, so its output depends on input order. Here a token is
constant if enough documents have it at the same position in the same leaf, and is a wildcard
otherwise. This needs only counts and is deterministic regardless of partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardmetrics.llm.columns import (
    left_join_by_key,
    document_key,
    let,
    lines,
    remove_lines,
    words,
)
from wardmetrics.llm.storage import materialize, stored_briefly, stored_large

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and thresholds for detecting recurring templates.

    A wildcard template applies to a line only if its constant tokens meet both
    ``min_constant_tokens`` and ``min_constant_share``. Otherwise the line is its own template,
    which avoids dropping prose that only shares a prefix.
    """

    leading_tokens: int = 2
    min_documents: int = 10
    min_constant_tokens: int = 3
    min_constant_share: float = 0.6


def _mask_token(token: Column) -> Column:
    """Replace a token containing a digit with the wildcard, as it always counts as variable."""
    return when(token.rlike("[0-9]"), WILDCARD).otherwise(token)


def _leaf_hash(tokens: Column, tree: TemplateTreeConfig) -> Column:
    """Hash a line's path through the parse tree, or return null if it has no tokens."""
    prefix = transform(F.slice(tokens, 1, tree.leading_tokens), _mask_token)
    return when(size(tokens) > 0, xxhash64(size(tokens), prefix))


def _assign_lines_to_leaves(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return each non-blank line with its leaf. ``content`` is a hash of the document's text."""
    keyed_df = docs.select(
        document_key("text").alias("key"), xxhash64("text").alias("content"), "text"
    )
    lines_df = keyed_df.select(
        "key", "content", posexplode(lines(col("text"))).alias("number", "line")
    )
    leaf = let(words(col("line")), lambda tokens: _leaf_hash(tokens, tree))
    # Exploding drops blank lines; a filter would be pushed down and tokenize every line twice.
    return lines_df.withColumn("leaf", explode(array_compact(array(leaf))))


def _find_recurring_keys(
    df: DataFrame, keys: list[str], tree: TemplateTreeConfig, *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and keep groups found in at least ``min_documents`` distinct documents."""
    counts_df = df.groupBy(*keys).agg(
        count_distinct("content").alias("documents"), *extra_aggs
    )
    return counts_df.filter(col("documents") >= tree.min_documents)


def _with_templates(candidates_df: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Add each line's template, looking up constant tokens once per distinct line.

    In larger corpora, more prose lines share a prefix and therefore a leaf. Those leaves have too
    few constant positions for any line to match a template, so their token lookup is skipped.
    """

    def explode_tokens(df: DataFrame, id_col: str) -> DataFrame:
        return df.select(id_col, "leaf", posexplode("tokens").alias("place", "token"))

    tokens = col("tokens")
    min_constants = greatest(
        lit(tree.min_constant_tokens), tree.min_constant_share * size(tokens)
    )
    join_keys = ["leaf", "place", "token"]
    constants_df = _find_recurring_keys(
        explode_tokens(candidates_df, "content"), join_keys, tree
    )
    constants_df = stored_large(
        constants_df.filter(_mask_token(col("token")) != WILDCARD).select(*join_keys)
    )
    position_counts_df = constants_df.groupBy("leaf").agg(
        count_distinct("place").alias("places")
    )
    eligible_lines_df = (
        candidates_df.select("line", "leaf", "tokens")
        .distinct()
        .join(stored_large(position_counts_df), "leaf")
        .filter(col("places") >= min_constants)
    )
    matches_df = (
        explode_tokens(eligible_lines_df, "line")
        .join(constants_df, join_keys, "left_semi")
        .groupBy("line")
        .agg(collect_list("place").alias("constant"))
    )

    constant_positions = coalesce("constant", array())
    wildcard_positions = array_except(
        sequence(lit(0), size(tokens) - 1), constant_positions
    )
    parts = concat(
        transform(
            constant_positions,
            lambda i: struct(i.alias("at"), tokens[i].alias("token")),
        ),
        transform(
            wildcard_positions,
            lambda i: struct(i.alias("at"), lit(WILDCARD).alias("token")),
        ),
    )
    use_wildcards = (size(constant_positions) >= min_constants) & (
        size(constant_positions) < size(tokens)
    )
    template = array_join(
        when(use_wildcards, sort_array(parts)["token"]).otherwise(tokens), " "
    )
    return candidates_df.join(stored_large(matches_df), "line", "left").select(
        "key", "content", "number", template.alias("template")
    )


def _parse_candidate_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the lines that could have a recurring template, along with their templates.

    A template can only recur if its leaf does, so one count per leaf prunes all other lines.
    """
    lines_df = _assign_lines_to_leaves(docs, tree)
    recurring_leaves_df = stored_large(
        _find_recurring_keys(lines_df, ["leaf"], tree).select("leaf")
    )
    candidates_df = (
        lines_df.join(recurring_leaves_df, "leaf", "left_semi")
        .withColumn("tokens", words(col("line")))
        .withColumn("line", xxhash64("tokens"))
    )
    with stored_briefly(candidates_df) as persisted_df:
        return materialize(_with_templates(persisted_df, tree))


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each recurring ``template`` and its ``documents`` count, for review."""
    return _find_recurring_keys(_parse_candidate_lines(docs, tree), ["template"], tree)


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines with a recurring template from ``text`` and add ``dropped_lines``.

    ``dropped_lines`` lists the zero-based numbers of the removed lines. With ``keep_first``, each
    template's lines are kept in the document with the smallest id, so no content is lost entirely.

    Documents with identical text count once, as do repeats within a document. Blank lines are
    never dropped, and null and empty texts are unchanged. Null ids sort last. Texts and lines are
    never truncated, regardless of length.
    """
    parsed_df = _parse_candidate_lines(docs, tree).withColumn(
        "template", xxhash64("template")
    )
    recurring_df = materialize(
        _find_recurring_keys(
            parsed_df, ["template"], tree, F.min("key.id").alias("first")
        )
    )
    dropped_df = parsed_df.join(recurring_df, "template")
    if keep_first:
        dropped_df = dropped_df.filter(col("key.id") != col("first"))
    line_numbers = sort_array(collect_set("number")).alias("dropped_lines")
    dropped_by_doc_df = stored_large(dropped_df.groupBy("key").agg(line_numbers))
    return left_join_by_key(docs, document_key("text"), dropped_by_doc_df).withColumns(
        {
            "text": remove_lines(col("text"), col("dropped_lines")),
            "dropped_lines": coalesce("dropped_lines", array()),
        }
    )
