"""Test benchmark contamination detection against exact edit distance."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    read_sample_column,
)
from tests.support import collect_by_key
from wardmetrics.llm import cgk, queries
from wardmetrics.llm.decontamination import MatchConfig, mark_contaminated
from wardmetrics.operators.frames import literal_table


def collect_leaks(spark, texts, items, config=MatchConfig()):
    benchmark = literal_table(spark, enumerate(items), "item_id long, text string")
    marked_df = mark_contaminated(documents(spark, texts), benchmark, config)
    return collect_by_key(marked_df, "doc_id", "leaks")


def test_substring_distance_is_exact():
    rng = random.Random(0)
    for _ in range(200):
        pattern, text = (rng.choices(range(3), k=rng.randint(0, 12)) for _ in range(2))
        distance, _ = cgk.substring_distance(np.array(pattern), np.array(text))
        assert distance == brute_force.substring_distance(pattern, text)


def test_rejects_unattainable_recall_target():
    with pytest.raises(ValueError, match="too many"):
        cgk.calibrate_walks(4, 4, 0.99, 0)


def test_meets_target_recall_at_max_allowed_edits(spark):
    items = [random_text(size, size) for size in (5, 9, 14, 20, 33, 37, 50, 64, 150)]
    injected_items = {doc_id: items[doc_id % len(items)] for doc_id in range(450)}
    texts = {
        i: f"{random_text(-i, i % 7)} {apply_random_edits(item, len(item.split()) // 5, i)} {random_text(~i, i % 3)}"
        for i, item in injected_items.items()
    }
    leaks = collect_leaks(spark, texts, items, MatchConfig(block_chars=1000))
    assert sum(map(bool, leaks.values())) >= 0.99 * len(texts)
    for doc_id, (leak,) in filter(lambda entry: entry[1], leaks.items()):
        distance = brute_force.substring_distance(
            injected_items[doc_id].split(), texts[doc_id].split()
        )
        assert (leak.item_id, leak.edit_distance) == (doc_id % len(items), distance)


def test_matches_only_whole_items_ignoring_case_and_punctuation(spark):
    words = (random_text("item", 39) + " straße").split()
    texts = {
        0: "«" + ",\n".join(words).upper() + "!»",
        1: "前言。今天天气很好我们去公园散步吧。结束",
        2: " ".join(words[:31]),
        3: " ".join(words[9:]),
        4: " ".join(sorted(words)),
        5: "yes or no",
    }
    leaks = collect_leaks(
        spark,
        texts,
        [" ".join(words), "今天天气很好，我们去公园散步吧", "yes or no", None],
    )
    assert leaks == dict.fromkeys(texts, []) | {0: [(0, 0, 40)], 1: [(1, 0, 16)]}


def test_reports_exact_matches_of_short_items_separately(spark):
    items = [
        "Paris",
        "yes or no",
        "Yes, or no?",
        "one two three four",
        "你好",
        "",
        random_text("item", 5),
    ]
    benchmark = literal_table(spark, enumerate(items), "item_id long, text string")
    cases = {
        "In PARIS, yes or no: Paris!": (False, [(0, 0, 2), (1, 0, 5), (2, 0, 5)]),
        f"{items[6]} one two three four": (True, [(3, 0, 9)]),
        "他说你好": (False, [(4, 0, 4)]),
        "Parisian one two four three": (False, []),
        None: (False, []),
    }
    # Concatenating any two of these would create a false match across a document boundary.
    cases |= {f"no {i} yes or": (False, []) for i in range(12)}
    marked_df = mark_contaminated(documents(spark, list(enumerate(cases))), benchmark)
    assert collect_by_key(marked_df, "text", "contaminated", "short_matches") == cases


def test_reports_best_match_per_item_when_document_repeats_full_benchmark(spark):
    items = [random_text(item_id, 30) for item_id in range(100)]
    edited_text = " ".join(
        apply_random_edits(item, 3, item_id) for item_id, item in enumerate(items)
    )
    leaks = collect_leaks(spark, {0: " ".join([edited_text, *items])}, items)
    assert leaks == {
        0: [
            (item_id, 0, len(edited_text.split()) + 30 * (item_id + 1))
            for item_id in range(100)
        ]
    }


def test_marks_sample_documents_containing_benchmark_items(spark, data_dir):
    def read_normalized_texts(table_name):
        texts = read_sample_column(data_dir, table_name, "text")
        return {
            row_id: " ".join(text.casefold().split()) for row_id, text in texts.items()
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalized_texts("documents").items()
    }
    assert any(expected.values())
    assert (
        collect_by_key(
            queries.decontamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
