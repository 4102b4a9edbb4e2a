"""Manually maintained code lists: chronic conditions, planned admissions and planned procedures.

All three share one table of ``list_name``, ``code``, ``category`` and an optional ``description``.
Codes are strings and are matched exactly, so case, whitespace and leading zeros are significant.
"""

import csv
import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    explode,
    from_json,
    isnotnull,
    lit,
    nullif,
    when,
)

from wardmetrics.operators.frames import literal_table, union_all
from wardmetrics.operators.hot_keys import HotKeys

CHRONIC_CONDITION = "chronic_condition"
PLANNED_ADMISSION = "planned_admission"
PLANNED_PROCEDURE = "planned_procedure"
LIST_NAMES = (CHRONIC_CONDITION, PLANNED_ADMISSION, PLANNED_PROCEDURE)

# Default lists, used when a site does not provide its own. Conditions and procedures are SNOMED CT
# codes; planned admissions are encounter descriptions.
DEFAULT_LISTS = resources.files(__package__) / "default_code_lists.csv"

# Lists up to this many rows are inlined in the query plan; larger ones are joined.
MAX_INLINE_ENTRIES = 500


def standard_code_lists(spark: SparkSession) -> DataFrame:
    """Load the bundled default code lists, including descriptions."""
    header, *entries = csv.reader(
        DEFAULT_LISTS.read_text(encoding="utf-8").splitlines()
    )
    return literal_table(spark, entries, ", ".join(f"{name} string" for name in header))


def compare_with_defaults(site_lists_df: DataFrame) -> DataFrame:
    """Return each distinct site or default entry with its origin and both descriptions."""
    default_df = standard_code_lists(site_lists_df.sparkSession)
    site_df = site_lists_df.filter(col("list_name").isin(*LIST_NAMES))
    combined_df = union_all([default_df.withColumn("shipped", lit(True)), site_df])
    is_default = isnotnull("shipped")
    description = nullif("description", lit(""))
    origin = when(bool_and(is_default), "default").when(bool_or(is_default), "both")
    return combined_df.groupBy("list_name", "code", "category").agg(
        origin.otherwise("site").alias("origin"),
        F.min(when(is_default, description)).alias("default_description"),
        F.min(when(~is_default, description)).alias("site_description"),
    )


class CodeLists:
    """Matches rows against a code-list table.

    A few codes account for most rows in clinical tables, so shuffling by code would cause heavy
    skew. Small lists are therefore inlined as ``IN`` predicates. Larger lists are joined with
    salting on hot keys, and Spark broadcasts them if their runtime size allows.
    """

    def __init__(
        self, entries_df: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
    ) -> None:
        self._entries = entries_df.select("list_name", "code", "category").dropna()
        head = self._entries.take(max_inline + 1)
        self._inline = sorted(set(head)) if len(head) <= max_inline else None

    def categories(self, *list_names: str) -> DataFrame:
        """Return the distinct ``list_name`` and ``category`` pairs in the given lists."""
        entries_df = self._entries.filter(col("list_name").isin(*list_names))
        return entries_df.select("list_name", "category").distinct()

    def short_list(self, list_name: str) -> list[str] | None:
        """Return a list's codes for a scan filter, or None if the lists are too large to inline."""
        if self._inline is None:
            return None
        return sorted({code for name, code, _ in self._inline if name == list_name})

    def matching(self, df: DataFrame, code_col: str, list_name: str) -> DataFrame:
        """Return the rows whose ``code_col`` is in the list, once per matching ``category``."""
        tagged_df = self.tag(df, code_col, list_name, "category")
        return tagged_df.withColumn("category", explode("category"))

    def tag(
        self, df: DataFrame, code_col: str, list_name: str, output_col: str
    ) -> DataFrame:
        """Add an array of the distinct categories matching ``code_col``, or null if none match."""
        if self._inline is None:
            lookup_df = (
                self._entries.filter(col("list_name") == list_name)
                .groupBy(col("code").alias(code_col))
                .agg(collect_set("category").alias(output_col))
            )
            tagged_df = HotKeys.find(df, code_col).join(df, lookup_df, code_col, "left")
            return tagged_df.select(*df.columns, output_col)

        categories_by_code: dict[str, list[str]] = {}
        for name, code, category in self._inline:
            if name == list_name:
                categories_by_code.setdefault(code, []).append(category)
        lookup_map = from_json(
            lit(json.dumps(categories_by_code)), "map<string, array<string>>"
        )
        lookup_key = col(code_col)
        return df.withColumn(
            output_col,
            when(lookup_key.isin(list(categories_by_code)), lookup_map[lookup_key]),
        )
