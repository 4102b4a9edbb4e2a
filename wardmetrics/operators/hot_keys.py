"""Detect hot keys (too many rows for one task) and salt them to mitigate join skew.

Rows are counted by hash bucket instead of by key. Each task then shuffles at most one row per
bucket, and the result is a bounded set of bucket ids regardless of key cardinality. A regular key
that shares a bucket with a hot key is also treated as hot, which changes its execution plan but
never its result.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

BUCKETS = 16_384

# Splitting a key adds a few stages. The overhead is never worthwhile below MIN_HOT_ROWS, always is
# above ALWAYS_HOT_ROWS, and in between only if the key exceeds HOT_KEY_FRACTION of the table.
MIN_HOT_ROWS = 100_000
ALWAYS_HOT_ROWS = 1_000_000
HOT_KEY_FRACTION = 0.1

# Total number of salt values that a join spreads the hot rows over. SALTS / BUCKETS is also the
# fraction by which replication grows the lookup table.
SALTS = 2048


def hash_bucket(key: str) -> Column:
    """Return the hash bucket id of the ``key`` column."""
    return expr(f"int(pmod(xxhash64(`{key}`), {BUCKETS}))")


def may_be_hot(row_count: Column) -> Column:
    """Return whether a bucket has enough rows to be a candidate for splitting."""
    return row_count > MIN_HOT_ROWS


@dataclass(frozen=True)
class HotKeys:
    """Row counts of the hash buckets that hold a hot key. Null counts as a key. Falsy if empty."""

    loads: Counter[int] = field(default_factory=Counter)

    @classmethod
    def find(cls, df: DataFrame, key: str) -> "HotKeys":
        """Count rows per hash bucket and return the buckets far above the average size."""
        candidates = (
            df.groupBy(hash_bucket(key))
            .count()
            .filter(may_be_hot(col("count")))
            .collect()
        )
        return cls.among(candidates, df.count()) if candidates else cls()

    @classmethod
    def among(cls, candidates: Iterable[tuple[int, int]], total: int) -> "HotKeys":
        """Select the hot buckets from (bucket, row count) pairs that passed ``may_be_hot``."""
        threshold = min(ALWAYS_HOT_ROWS, HOT_KEY_FRACTION * total) + 2 * total / BUCKETS
        return cls(
            Counter(
                {bucket: count for bucket, count in candidates if count > threshold}
            )
        )

    def __bool__(self) -> bool:
        return bool(self.loads)

    def __or__(self, other: "HotKeys") -> "HotKeys":
        return HotKeys(self.loads | other.loads)

    def include(self, key: str) -> Column:
        """Return whether a row's key is in a hot bucket. The result is never null."""
        return hash_bucket(key).isin(sorted(self.loads))

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        key: str,
        how: str,
        salt_by: str | None = None,
    ) -> DataFrame:
        """Join ``df`` to a ``lookup`` with few rows per key, using an inner or left join type.

        Rows with a hot key are salted, and only their lookup rows are replicated per salt. The
        salt is derived from the ``salt_by`` column if given, otherwise from the partition id.
        """
        if not self:
            return df.join(lookup, key, how)
        n_salts = self._salts(key)
        salt = pmod(F.hash(salt_by or spark_partition_id()), n_salts)
        replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        return (
            df.withColumn("_salt", salt)
            .join(replicated, [key, "_salt"], how)
            .drop("_salt")
        )

    def _salts(self, key: str) -> Column:
        """Return a key's salt count: proportional to its bucket's row count, or 1 if not hot."""
        total = self.loads.total()
        entries = ", ".join(
            f"{b}, {math.ceil(SALTS * n / total)}" for b, n in self.loads.items()
        )
        return when(
            self.include(key), expr(f"map({entries})")[hash_bucket(key)]
        ).otherwise(1)
