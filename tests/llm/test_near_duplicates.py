"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    read_sample_column,
)
from tests.support import collect_by_key
from wardmetrics.llm import queries
from wardmetrics.llm.chosen_path import ForestConfig
from wardmetrics.llm.components import connected_components
from wardmetrics.llm.near_duplicates import BlockingConfig, mark_near_duplicates
from wardmetrics.llm.shingles import JaccardSimilarity
from wardmetrics.operators.frames import literal_table


def collect_components(df):
    return collect_by_key(df, "doc_id", "n_shingles", "component_id")


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(7)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(-300, 0), k=2) for _ in range(160)),
    ]
    roots = brute_force.find_components(range(-300, 200), edges)
    components_df = connected_components(literal_table(spark, edges, "a long, b long"))
    assert collect_by_key(components_df, "vertex", "root") == {
        vertex: root for vertex, root in roots.items() if vertex != root
    }


def test_sample_clusters_match_brute_force(spark, data_dir):
    expected = brute_force.find_near_duplicates(
        read_sample_column(data_dir, "documents", "text"), 2
    )
    assert collect_components(queries.near_duplicates(spark, data_dir)) == expected


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    texts = {}
    for doc_id in range(0, 2000, 2):
        texts[doc_id] = random_text(doc_id, 101)
        texts[doc_id + 1] = random_text(doc_id, 81 if doc_id % 4 else 80)
    components = collect_components(
        mark_near_duplicates(documents(spark, texts), JaccardSimilarity(2))
    )
    linked_ids = {
        doc_id for doc_id in range(0, 2000, 2) if components[doc_id + 1][1] == doc_id
    }
    assert linked_ids <= set(range(2, 2000, 4)) and len(linked_ids) >= 498


@pytest.mark.parametrize(
    "blocks",
    [BlockingConfig(), BlockingConfig(documents=16)],
    ids=["one block", "many"],
)
def test_dense_clusters_match_brute_force(spark, blocks):
    original = random_text("dense", 200)
    variant = apply_random_edits(random_text("dense", 200), 7, "variant")
    texts = {
        doc_id: apply_random_edits(original, doc_id % 8, doc_id)
        for doc_id in range(120)
    }
    texts |= {
        doc_id: apply_random_edits(variant, doc_id % 5, doc_id)
        for doc_id in range(120, 160)
    }
    texts |= dict(
        enumerate(["Two words", "two\n WORDS", "two", "É", "é", "", "", None], 200)
    )
    docs = documents(spark, texts)
    marked_df = mark_near_duplicates(
        docs, JaccardSimilarity(), ForestConfig(node_limit=4), blocks
    )
    assert collect_components(marked_df) == brute_force.find_near_duplicates(texts, 5)
