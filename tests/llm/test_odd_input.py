"""Test every operator on edge-case input.

Covers null, empty and very long texts, duplicate rows, column name collisions and empty DataFrames.
"""

import pytest
from pyspark.sql.functions import col, concat, lit, translate

from tests.llm.corpus import documents, random_text, with_conflicting_columns
from wardmetrics.llm import byte_bpe
from wardmetrics.llm.decontamination import mark_contaminated
from wardmetrics.llm.line_templates import drop_template_lines
from wardmetrics.llm.main_text import extract_main_text
from wardmetrics.llm.near_duplicates import mark_near_duplicates
from wardmetrics.llm.personal_data import find_personal_data
from wardmetrics.llm.quality_classifier import fit_quality_model, score_quality
from wardmetrics.llm.quality_rules import apply_quality_rules
from wardmetrics.llm.span_tagger import fit_span_tagger
from wardmetrics.llm.substring_dedup import remove_repeats
from wardmetrics.llm.url_filter import filter_urls

NORMAL_TEXT = random_text("ordinary") + " a@b.example"
# Put the content the operators must detect at the very end of the long text to catch truncation.
LONG_TEXT = random_text("long", 60_000) + " " + NORMAL_TEXT
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, NORMAL_TEXT),
    (4, NORMAL_TEXT),
    (5, LONG_TEXT),
    (None, NORMAL_TEXT),
]
BYTE_LENGTHS = [len((text or "").encode()) for _, text in ROWS]


def decontaminate(docs):
    benchmark = docs.selectExpr("doc_id AS item_id", "text").filter("doc_id <= 4")
    return mark_contaminated(docs, benchmark)


def classify(docs):
    return score_quality(
        docs, fit_quality_model(docs, docs.filter("doc_id IS NULL OR doc_id > 3"))
    )


def judge_urls(docs):
    pages_df = docs.withColumn(
        "url", concat(lit("http://"), translate("text", "@", "/"))
    )
    return filter_urls(pages_df, pages_df.filter("doc_id IN (1, 2, 4)"))


def find_spans(docs):
    spans_expr = (
        "array(named_struct('kind', 'id', 'start', 0, 'end', 4), NULL) AS spans"
    )
    labelled_df = docs.selectExpr(
        "if(doc_id > 1, '1234 is not a word', NULL) AS text", spans_expr
    )
    return find_personal_data(docs, fit_span_tagger(labelled_df))


def round_trip(docs):
    vocabulary = byte_bpe.Vocabulary.from_ranks(
        {bytes([byte]): byte for byte in range(256)}
    )
    return byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)


def extract(docs):
    return extract_main_text(
        docs.withColumns({"url": col("source"), "html": col("text")})
    )


CASES = [
    (decontaminate, "contaminated", [False] * 3 + [True] * 4),
    (apply_quality_rules, "if(kept, n_words, NULL)", [None] * 3 + [61, 61, 60_061, 61]),
    (classify, "score >= 0.3", [False] * 3 + [True] * 4),
    (judge_urls, "verdict", ["allow"] * 3 + ["block", "block", "allow", "block"]),
    (drop_template_lines, "text", [text for _, text in ROWS]),
    (find_spans, "size(filter(spans, span -> span.by_pattern))", [0] * 3 + [1] * 4),
    (
        remove_repeats,
        "length(kept_bytes)",
        [*BYTE_LENGTHS[:5], BYTE_LENGTHS[5] - BYTE_LENGTHS[6], 0],
    ),
    (round_trip, "string(decoded)", [text or "" for _, text in ROWS]),
    (mark_near_duplicates, "if(kept, component_id, -1)", [1, 2, 3, 4, 4, 5, None]),
    (extract, "text", [(text or "").strip() for _, text in ROWS]),
]


@pytest.mark.parametrize(("operator", "finding", "expected"), CASES)
def test_handles_edge_case_rows(spark, operator, finding, expected):
    result_df = operator(with_conflicting_columns(documents(spark, ROWS)))
    passthrough_columns = [
        "key",
        "key_",
        "record",
        "line",
        "content",
        "block",
        "words",
        "page",
        "`a.b`",
    ]
    rows = sorted(
        result_df.selectExpr("nvl(doc_id, 9)", finding, *passthrough_columns).collect()
    )
    assert [row[1] for row in rows] == expected
    assert {value for row in rows for value in row[2:]} == {"mine"}
    assert len(set(map(str.lower, result_df.columns))) == len(result_df.columns)


@pytest.mark.parametrize("operator", [case[0] for case in CASES])
def test_handles_empty_input(spark, operator):
    assert operator(documents(spark, {})).collect() == []
