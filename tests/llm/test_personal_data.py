"""Test PII regex patterns and the span tagger. All names, addresses and numbers are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import documents, random_text
from tests.support import collect_by_key
from wardmetrics.llm.crf import Crf
from wardmetrics.llm.personal_data import find_personal_data, mask_spans
from wardmetrics.llm.span_tagger import fit_span_tagger

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def sentence(seed):
    rng = random.Random(seed)
    randint = rng.randint
    kind, cue, value = rng.choice(
        [
            ("phone", "", f"({randint(200, 999)}) 555-{randint(1000, 9999)}"),
            ("name", "Dr. ", random_text((seed, "name"), 2).title().replace("É", "E")),
            (
                None,
                "",
                rng.choice(
                    [f"{randint(1900, 2020)}", random_text((seed, "place"), 2).title()]
                ),
            ),
        ]
    )
    prefix = f"{random_text(seed, randint(0, 5))} {cue}"
    text = f"{prefix}{value}{rng.choice(['', ','])} {random_text(-seed, randint(0, 5))}"
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


def compute_path_scores(crf, features):
    emissions = crf.emissions(features)
    return {
        path: crf.weights[-1, path[0]]
        + emissions[np.arange(len(path)), path].sum()
        + sum(crf.transitions[pair] for pair in pairwise(path))
        for path in product(range(3), repeat=len(emissions))
    }


def test_viterbi_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 3])
    crf = Crf(rng.normal(size=(10, 3)))
    features = rng.integers(6, size=(2, lengths.sum()))
    seq_slices = [
        slice(*bounds) for bounds in pairwise(np.unique([0, *np.cumsum(lengths)]))
    ]
    labels = crf.viterbi(features, lengths)
    for seq_slice in seq_slices:
        scores = compute_path_scores(crf, features[:, seq_slice])
        assert tuple(labels[seq_slice]) == max(scores, key=scores.get)

    def loss(weights):
        model = Crf(weights)
        scored_seqs = [
            (
                compute_path_scores(model, features[:, seq_slice]),
                tuple(labels[seq_slice]),
            )
            for seq_slice in seq_slices
        ]
        return sum(
            np.logaddexp.reduce([*path_scores.values()]) - path_scores[target]
            for path_scores, target in scored_seqs
        )

    perturbation = rng.normal(size=crf.weights.shape) * 1e-6
    numerical_delta = (
        loss(crf.weights + perturbation) - loss(crf.weights - perturbation)
    ) / 2
    analytic_delta = (crf.gradient(features, lengths, labels) * perturbation).sum()
    assert analytic_delta == pytest.approx(numerical_delta, rel=1e-4)


def test_tagger_finds_held_out_spans(spark):
    tagger = fit_span_tagger(
        spark.createDataFrame(map(sentence, range(300)), LABELLED_SCHEMA)
    )
    held_out = {seed: sentence(seed) for seed in range(1000, 1300)}
    docs = documents(spark, {seed: text for seed, (text, _) in held_out.items()})
    predictions = collect_by_key(find_personal_data(docs, tagger), "doc_id", "spans")
    is_correct = [
        [span[:3] for span in predictions[seed]] == spans
        for seed, (_, spans) in held_out.items()
    ]
    assert sum(is_correct) >= 294


def test_pattern_spans_match_reference_regexes(spark):
    fragments = [
        "a@b.example",
        "_",
        "@",
        ".",
        "-",
        " ",
        "🙂",
        "1",
        "0001.",
        "10.0.0.255",
        "256",
    ]
    fragments += [
        "+",
        "\n",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
        "4111111111111111@c.example",
    ]
    rng = random.Random(3)
    texts = {doc_id: "".join(rng.choices(fragments, k=8)) for doc_id in range(1500)}
    texts[-1] = "7" * 3000 + " @ 1.2.3." + "9" * 3000
    untrained_tagger = fit_span_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    actual = collect_by_key(
        find_personal_data(documents(spark, texts), untrained_tagger), "doc_id", "spans"
    )
    for doc_id, text in texts.items():
        assert actual[doc_id] == [
            (*span, True) for span in brute_force.find_pattern_spans(text)
        ]


def test_masking_covers_overlapping_spans(spark):
    docs = documents(
        spark, {1: "🙂 to a@10.0.0.1.example, 10.0.0.2.", 2: None, 3: "none"}
    )
    tagged_df = find_personal_data(
        docs, fit_span_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    )
    masked_df = tagged_df.withColumn("safe", mask_spans(col("text"), col("spans")))
    assert collect_by_key(masked_df, "doc_id", "safe") == {
        1: "🙂 to [email][ip], [ip].",
        2: None,
        3: "none",
    }
