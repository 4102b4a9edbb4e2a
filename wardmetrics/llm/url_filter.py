"""Allow or block pages by URL, using only built-in Spark functions.

Host and path rules take precedence. Pages that match no rule are checked against a URL blocklist.
The blocklist can be far too large to broadcast, so a blocked Bloom filter of it is broadcast
instead, and only the candidate matches are shuffled for an exact join with the blocklist.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    when,
    xxhash64,
)

from wardmetrics.llm.columns import ascii_lower, null_to_empty, unique_column_name
from wardmetrics.llm.storage import materialize

ALLOW, BLOCK = "allow", "block"
WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK

# Capture groups: host, path, query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER_PATTERN = (
    r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|mc_cid|mc_eid|ref)(=|$)"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the lowercased host (first ``://`` up to ``/``, ``?`` or ``#``); empty if absent."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if there is no ``://``."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, index file, trailing and repeated
    slashes, tracking parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?(.*?)\.?(:80|:443)?$", "$3")
    path = regexp_replace(url_path(url), "/+", "/")
    path = regexp_replace(path, r"/(index\.(html?|php))?$", "")
    parameters = F.filter(
        split(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3), "&"),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(url_host(url) != "", concat_ws("?", concat(host, path), query))


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter as a table of 512-bit blocks. A key sets one bit in each word of one block."""

    blocks: DataFrame
    n_blocks: int

    @staticmethod
    def _block(key: Column, n_blocks: int) -> Column:
        return pmod(xxhash64(key), lit(n_blocks))

    @staticmethod
    def _bits(key: Column) -> list[Column]:
        """Return the key's single-bit mask for each word of its block."""
        key_hash = xxhash64(lit("bits"), key)
        offsets = (
            shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(WORDS_PER_BLOCK)
        )
        one = lit(1).cast("long")
        return [
            call_function("shiftleft", one, offset.cast("int")) for offset in offsets
        ]

    @classmethod
    def build(
        cls, keys: DataFrame, bits_per_key: int, max_bytes: int
    ) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` column.

        The size is capped at ``max_bytes``. Past the cap, more keys raise the false positive rate.
        """
        required_blocks = ceil(keys.count() * bits_per_key / (8 * BLOCK_BYTES))
        n_blocks = max(1, min(required_blocks, max_bytes // BLOCK_BYTES))
        key = col("key")
        words = array(*map(bit_or, cls._bits(key))).alias("words")
        blocks = keys.groupBy(cls._block(key, n_blocks).alias("block")).agg(words)
        return cls(materialize(blocks), n_blocks)

    def probe(self, df: DataFrame, key: Column, flag_col: str) -> DataFrame:
        """Add a membership flag that may have false positives but no false negatives."""
        block_col = unique_column_name(df, "block")
        words_col = unique_column_name(df, "words")
        checks = [
            col(words_col)[i].bitwiseAND(bit) != 0
            for i, bit in enumerate(self._bits(key))
        ]
        return (
            df.withColumn(block_col, self._block(key, self.n_blocks))
            .join(broadcast(self.blocks.toDF(block_col, words_col)), block_col, "left")
            .withColumn(
                flag_col, coalesce(reduce(and_, checks, key.isNotNull()), lit(False))
            )
            .drop(block_col, words_col)
        )


def flag_listed_urls(
    pages: DataFrame,
    url_list: DataFrame,
    bits_per_url: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``canonical_url`` and a ``listed`` flag for pages whose canonical URL is in ``url_list``.

    The result is exact regardless of the Bloom filter size. A URL without a host is never listed.
    """
    key_col = unique_column_name(pages, "key")
    canonical = col("canonical_url")
    keys = materialize(
        url_list.select(canonical_url(col("url")).alias("key")).dropna().distinct()
    )
    probed = BlockedBloomFilter.build(keys, bits_per_url, max_filter_bytes).probe(
        pages.withColumn("canonical_url", canonical_url(col("url"))),
        canonical,
        "listed",
    )
    verified = (
        probed.filter("listed")
        .join(
            keys.toDF(key_col).hint("shuffle_hash"), canonical == col(key_col), "left"
        )
        .withColumn("listed", col(key_col).isNotNull())
        .drop(key_col)
    )
    return probed.filter(~col("listed")).unionByName(verified)


def filter_urls(
    pages: DataFrame, blocklist: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the output of ``flag_listed_urls``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is
    null and the page is blocked if it is in the blocklist. A null, empty or malformed URL has an
    empty host and path and is allowed. Duplicate rows in either table do not affect the verdict.
    """
    host, path = col("host"), col("path")
    rule_decisions = [
        when(rule.fits(host, path), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    blocklist_decision = array(lit(None), when(col("listed"), BLOCK).otherwise(ALLOW))
    decision = coalesce(*rule_decisions, blocklist_decision)
    return (
        flag_listed_urls(pages, blocklist)
        .withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .withColumns({"rule": decision[0], "verdict": decision[1]})
    )
