"""Test quality rules against SQL and brute-force references, and the classifier against held-out labels."""

import zlib

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import documents, random_text, read_sample_column
from tests.support import assert_matches_definition, collect_by_key
from wardmetrics.llm import queries
from wardmetrics.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from wardmetrics.llm.quality_rules import (
    QualityLimits,
    apply_quality_rules,
    text_statistics,
)


def test_text_statistics_match_sql_definition(spark, data_dir):
    result_df = queries.quality_rules(spark, data_dir)
    assert_matches_definition(
        result_df.select(result_df.columns[:7]), "text_statistics", data_dir
    )


def test_text_statistics_edge_cases(spark):
    texts = [None, "", "a", "a a", "a a a", "a a a a", "a b c d a b\nc", "a b c A b c"]
    texts += [
        "🙂\xa0é <#>",
        "x\n \n \nx\nx\r\n\n",
        "ab c d a bc d",
        "a\vb\fc\x1cd\u2028e",
    ]
    docs = documents(spark, list(enumerate(texts)))
    actual = collect_by_key(
        docs.withColumn("counts", text_statistics(col("text"))), "doc_id", "counts"
    )
    assert actual == dict(enumerate(map(brute_force.text_statistics, texts)))


def test_line_frequency_counts_distinct_documents_per_host(spark):
    boilerplate = random_text("notice", 70)
    duplicate_text = random_text("copied")
    texts = {
        i: f"{random_text(i, 80)}\n\nPAGE  {i} of 9\n{boilerplate}" for i in range(6)
    }
    texts |= {
        6: f"{boilerplate}\n{random_text(6, 69)}",
        7: f"{boilerplate}\n{random_text(7, 70)}",
        8: boilerplate,
    }
    texts |= dict.fromkeys(range(10, 20), duplicate_text) | {
        20: random_text(20) + "\nown line" * 6
    }
    result_df = apply_quality_rules(documents(spark, texts, {8: "elsewhere"}))
    expected = {i: (text, True) for i, text in texts.items()}
    expected |= {i: (random_text(i, 80) + "\n", True) for i in range(6)}
    expected |= {6: (random_text(6, 69), False), 7: (random_text(7, 70), True)}
    assert collect_by_key(result_df, "doc_id", "text", "kept") == expected


def test_keeps_lines_within_max_line_share(spark):
    texts = {i: random_text(i) + "\nshared" * (i < 10) for i in range(20)}
    result_df = apply_quality_rules(
        documents(spark, texts), QualityLimits(max_line_share=0.5)
    )
    assert collect_by_key(result_df, "doc_id", "text") == texts


def test_removes_long_boilerplate_regardless_of_host_size(spark):
    boilerplate = random_text("notice", 70)
    texts = {
        i: random_text(i) + f"\n{boilerplate}\nsee also" * (i < 6) for i in range(1400)
    }
    expected = {i: (random_text(i) + "\nsee also" * (i < 6), i >= 6) for i in texts}
    result_df = apply_quality_rules(documents(spark, texts))
    assert collect_by_key(result_df, "doc_id", "text", "kept") == expected


def test_classifier_predicts_held_out_labels(spark, large_dir):
    labels = read_sample_column(large_dir, "labels", "quality")
    rows = queries.quality_classifier(spark, large_dir).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [row for row in rows if row.held_out]
    for label in (0, 1):
        predicted = [
            row.predicted for row in held_out if labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= 0.95 * len(predicted) > 0


@pytest.mark.parametrize("good", [300, 800])
def test_estimates_class_prior_without_negative_labels(spark, good):
    texts = {
        i: random_text(i, 30) if i < good else random_text(i, 3) + " $$$" * 20
        for i in range(1000)
    }
    docs = documents(spark, texts)
    trusted_docs = docs.filter(f"doc_id < {good} AND doc_id % 2 = 0")
    model = fit_quality_model(docs, trusted_docs, TrainingConfig(max_examples=900))
    assert model.prior == pytest.approx(good / 1000, abs=0.03)
    scores = collect_by_key(score_quality(docs, model), "doc_id", "score")
    assert (
        sum((score >= 0.3) == (doc_id < good) for doc_id, score in scores.items())
        >= 970
    )


def make_mixed_quality_texts(num_good, num_docs):
    # The first num_good texts are high quality; the rest are synthetic low-quality texts.
    return {
        i: random_text(i, 30) if i < num_good else random_text(i, 3) + " $$$" * 20
        for i in range(num_docs)
    }


def test_large_duplicate_group_does_not_inflate_low_quality_scores(spark):
    texts = make_mixed_quality_texts(700, 1000) | dict.fromkeys(
        range(1000, 1500), random_text("copied", 30)
    )
    docs = documents(spark, texts)
    trusted_docs = docs.filter("doc_id NOT BETWEEN 700 AND 999 AND doc_id % 2 = 0")
    model = fit_quality_model(docs, trusted_docs, TrainingConfig(max_examples=300))
    assert model.prior == pytest.approx(0.7, abs=0.03)
    scores = collect_by_key(score_quality(docs, model), "doc_id", "score")
    assert {doc_id for doc_id, score in scores.items() if score < 0.3} == set(
        range(700, 1000)
    )


def test_max_examples_does_not_downsample_corpus(spark):
    docs = documents(spark, make_mixed_quality_texts(400, 600))
    capped_model, full_model = (
        fit_quality_model(
            docs, docs.filter("doc_id < 50"), TrainingConfig(max_examples=limit)
        )
        for limit in (50, 600)
    )
    assert capped_model.weights == pytest.approx(full_model.weights, abs=1e-3)


def test_scores_default_to_half_without_trusted_texts(spark):
    docs = documents(spark, {1: "some text", 2: None})
    model = fit_quality_model(docs, docs.limit(0))
    assert collect_by_key(score_quality(docs, model), "doc_id", "score") == {
        1: 0.5,
        2: 0.5,
    }
