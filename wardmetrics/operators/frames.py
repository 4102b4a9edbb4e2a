"""Helpers for reshaping DataFrames and controlling their recomputation."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, from_json, inline, lit, stack
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, it starts no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    parsed_rows = from_json(lit(rows_json), ArrayType(struct), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown by passing each row unchanged through a one-row generator.

    A pushed-down filter duplicates every expression it references. It also makes the plans for two
    uses of the same DataFrame differ, which prevents Spark from reusing their shuffle exchange.
    """
    column_list = ", ".join(f"`{name}`" for name in rows.columns)
    return rows.selectExpr(f"stack(1, {column_list}) AS ({column_list})")


def pin_partitioning(rows: DataFrame) -> DataFrame:
    """Plan the DataFrame eagerly so that every later job reads it with the same partitioning.

    Nothing is persisted. Spark otherwise recomputes file splits per job from the available cores.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a ``with`` block.

    Its actual size is then known, so Spark broadcasts it in joins if and only if it is small.
    Lost partitions are recomputed from lineage.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def explode_named_values(
    values: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Generate one row per entry, with its key in ``name_col`` and its value in ``value_col``."""
    stack_args = (arg for key, column in values.items() for arg in (lit(key), column))
    return stack(lit(len(values)), *stack_args).alias(name_col, value_col)


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, with its key in ``name_col`` and its ``row_count``."""
    return union_all(
        df.select(lit(table_name).alias(name_col), count("*").alias("row_count"))
        for table_name, df in tables.items()
    )
