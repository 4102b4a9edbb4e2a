"""Test suffix arrays and substring deduplication against brute-force references."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import documents, random_text, read_sample_column
from tests.support import collect_by_key
from wardmetrics.llm import queries
from wardmetrics.llm.substring_dedup import SubstringDedupConfig, remove_repeats
from wardmetrics.llm.suffix_array import suffix_array


@settings(max_examples=300, database=None, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4))
def test_suffixes_are_sorted(pattern, repetitions):
    symbols = pattern * repetitions
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    "shard_bytes", [1 << 19, 60], ids=["roomy shards", "hot anchors"]
)
def test_dense_repeats_match_brute_force(spark, shard_bytes):
    rng = random.Random(5)
    fragments = ["a", "ab", "é", "\0", "a" * 25, "a common phrase", "xyz" * 6]
    texts = {
        i - 50: "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        for i in range(150)
    }
    result_df = remove_repeats(
        documents(spark, texts), SubstringDedupConfig(21, 8, shard_bytes)
    )
    expected = brute_force.remove_repeated_substrings(texts, 21)
    assert (
        collect_by_key(result_df, "doc_id", "removed_spans", "kept_bytes") == expected
    )


def test_repeat_must_reach_min_length_within_one_document(spark):
    passage = random_text("passage").replace("é", "z")[:200]
    texts = {5: passage, 6: passage[:99], 7: passage[99:198], 8: f"<{passage[50:150]}>"}
    texts[9] = "q" * 101
    actual = collect_by_key(
        remove_repeats(documents(spark, texts)), "doc_id", "removed_spans"
    )
    assert actual == {5: [], 6: [], 7: [], 8: [(1, 101)], 9: [(1, 101)]}


def test_single_byte_runs_of_varying_length_do_not_overflow_shards(spark, monkeypatch):
    monkeypatch.setattr("wardmetrics.llm.suffix_array.MAX_SYMBOLS", 3000)
    texts = {i: "-" * (100 + i) for i in range(100)}
    result_df = remove_repeats(
        documents(spark, texts), SubstringDedupConfig(shard_bytes=1000)
    )
    expected = brute_force.remove_repeated_substrings(texts)
    assert (
        collect_by_key(result_df, "doc_id", "removed_spans", "kept_bytes") == expected
    )


def test_sample_corpus_matches_brute_force(spark, tiny_dir):
    texts = read_sample_column(tiny_dir, "documents", "text")
    expected = {}
    for doc_id, (spans, kept_bytes) in brute_force.remove_repeated_substrings(
        texts
    ).items():
        size = len(texts[doc_id].encode())
        expected[doc_id] = (
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
    result_df = queries.substring_dedup(spark, tiny_dir)
    assert collect_by_key(result_df, *result_df.columns) == expected
