"""Tests for the skew-resistant operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.support import assert_same_rows, collect_by_key, largest_partition_share
from wardmetrics.operators import hot_keys
from wardmetrics.operators.frames import literal_table
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.operators.paths import resolve_terminal_nodes
from wardmetrics.operators.running import running_totals, with_row_number
from wardmetrics.operators.timeline import TIMESTAMP_COLUMN, Timeline

SKEWED_KEYS = ["busy"] * 6 + [None] * 3 + list("abcdefghijklmnop")


@pytest.mark.usefixtures("skewed")
@pytest.mark.parametrize("look_ahead", [False, True])
@pytest.mark.parametrize("split_hot_keys", [False, True])
def test_timeline_totals_match_brute_force(spark, look_ahead, split_hot_keys):
    rng = random.Random(3)
    timestamps = [None, *range(-5, 12)]
    probe_rows = [
        (probe_id, rng.choice(SKEWED_KEYS), rng.choice(timestamps))
        for probe_id in range(300)
    ]
    event_rows = [
        (rng.choice(SKEWED_KEYS), rng.choice(timestamps), rng.randint(-9, 9))
        for _ in range(300)
    ]
    probes_df = literal_table(spark, probe_rows, "id int, key string, at int")
    events_df = literal_table(
        spark, event_rows, f"key string, {TIMESTAMP_COLUMN} int, total int"
    )
    detected_hot_keys = HotKeys.find(probes_df, "key") if split_hot_keys else HotKeys()
    assert bool(detected_hot_keys) == split_hot_keys

    def compute_expected_totals(key, probe_ts):
        key_events = [
            (ts, value)
            for k, ts, value in event_rows
            if k == key and None not in (k, ts, probe_ts)
        ]
        values = [
            value
            for ts, value in key_events
            if (ts >= probe_ts if look_ahead else ts <= probe_ts)
        ]
        return (sum(values), min(values)) if values else (None, None)

    aggregations = {"total": F.sum, "low": F.min}
    events_df = events_df.withColumn("low", col("total"))
    totals_df = Timeline(["key"], detected_hot_keys, look_ahead).totals(
        probes_df, col("at"), events_df, aggregations
    )
    assert_same_rows(
        totals_df.collect(),
        [(*probe, *compute_expected_totals(*probe[1:])) for probe in probe_rows],
    )


@pytest.mark.usefixtures("skewed")
@pytest.mark.parametrize(
    "at", ["id", "0"], ids=["spread over time", "all at one instant"]
)
def test_timeline_distributes_hot_key_across_partitions(spark, at):
    df = spark.range(4000).selectExpr("id", "'busy' AS key", f"bigint({at}) AS at")
    running_counts_df = Timeline(["key"], HotKeys.find(df, "key")).own_totals(
        df, col("at"), col("at"), {"so_far": lit(1)}, {"so_far": F.sum}
    )
    assert largest_partition_share(running_counts_df) < 0.16
    expected = {n: n + 1 if at == "id" else 4000 for n in range(4000)}
    assert collect_by_key(running_counts_df, "id", "so_far") == expected


@pytest.mark.usefixtures("skewed")
def test_only_heavily_skewed_keys_are_detected_as_hot(spark):
    df = spark.range(900).selectExpr(
        "elt(int(id % 3) + 1, 'busy', NULL, string(id)) AS key"
    )
    hot_rows_df = df.filter(HotKeys.find(df, "key").include("key"))
    assert Counter(key for (key,) in hot_rows_df.collect()) == {"busy": 300, None: 300}


@pytest.mark.usefixtures("skewed")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("spread_by", ["id", None])
def test_salted_join_matches_unsalted_join(spark, how, spread_by):
    df = literal_table(spark, enumerate(SKEWED_KEYS * 10), "id int, key string")
    lookup_df = literal_table(
        spark, enumerate(["busy", "busy", "a", None]), "value int, key string"
    )
    joined_df = HotKeys.find(df, "key").join(df, lookup_df, "key", how, spread_by)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


@pytest.mark.usefixtures("many_slices")
def test_salted_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 100)
    df = spark.range(4000).selectExpr("id", "string(id DIV 4000) AS key")
    lookup_df = spark.range(3).selectExpr("string(id) AS key").hint("merge")
    joined_df = HotKeys.find(df, "key").join(
        df.hint("merge"), lookup_df, "key", "inner", "id"
    )
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.usefixtures("many_slices")
def test_running_totals_carry_across_partitions_and_reset_per_group(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["big"] * 8 + ["small", None]), n, rng.randint(0, 9))
        for n in range(500)
    ]
    df = literal_table(spark, rows, "key string, place int, value int")
    expected = {}
    for key in ("big", "small", None):
        positions, values = zip(
            *((n, value) for k, n, value in reversed(rows) if k == key)
        )
        expected |= dict(zip(positions, accumulate(values)))
    totals_df = running_totals(df, ["key"], [desc("place")], {"value": F.sum})
    assert collect_by_key(totals_df, "place", "value") == expected


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("size", [0, 1, 300])
def test_row_numbers_are_consecutive_from_one(spark, size):
    ranked_df = with_row_number(spark.range(size), [], [desc("id")])
    assert collect_by_key(ranked_df, "id", "position") == {
        n: size - n for n in range(size)
    }


@pytest.mark.usefixtures("skewed")
def test_long_and_converging_paths_resolve_to_terminal_nodes(spark):
    edges = (
        {n: n + 1 for n in range(70)} | dict.fromkeys(range(100, 160), 30) | {200: 201}
    )

    def traverse(node):
        steps = 0
        while node in edges:
            node, steps = edges[node], steps + 1
        return node, steps

    resolved_df = resolve_terminal_nodes(
        literal_table(spark, edges.items(), "node int, target int")
    )
    assert collect_by_key(resolved_df, "node", "target", "steps") == {
        node: traverse(node) for node in edges
    }
