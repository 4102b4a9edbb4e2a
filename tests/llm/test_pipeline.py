"""Test the corpus pipeline end to end, and each stage on edge-case input."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key
from wardmetrics.llm import byte_bpe, line_templates
from wardmetrics.llm.queries import VOCABULARY_FILE
from wardmetrics.operators.frames import literal_table

BENCHMARK_ITEM = random_text("item", 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = literal_table(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_only_clean_text_is_tokenized(spark, folder):
    clean_texts = {doc_id: random_text(doc_id, 200) for doc_id in range(12)}
    texts = {
        doc_id: f"{text}\nSent from desk {doc_id} today"
        for doc_id, text in clean_texts.items()
    }
    texts |= {
        20: "too short",
        21: apply_random_edits(clean_texts[3], 1, 0),
        22: f"{random_text(22)} {BENCHMARK_ITEM}",
        23: clean_texts[4],
    }
    docs = documents(spark, texts, {doc_id: f"host{doc_id}" for doc_id in texts})
    docs.write.parquet(f"{folder}/documents.parquet")
    vocabulary = byte_bpe.Vocabulary.read(VOCABULARY_FILE)
    decoded_df = byte_bpe.decode(corpus_pipeline.run(spark, folder), vocabulary)
    expected = {
        doc_id: (text.encode(), True)
        for doc_id, text in (clean_texts | {0: texts[0]}).items()
    }
    assert collect_by_key(decoded_df, "doc_id", "decoded", "round_trips") == expected


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [0, 3, 3, 4]),
        ("line_dedup", [0, 1, 2, 3, 3, 4]),
        ("near_dedup", [0, 1, 2, 3, 4]),
        ("decontamination", [0, 1, 2, 3, 3, 4]),
        ("byte_bpe", [0, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, name, staying
):
    rows = [
        (None, random_text(0)),
        (1, None),
        (2, ""),
        *[(3, random_text(3))] * 2,
        (4, random_text(4, 30_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs, folder)
    result_rows = result_df.collect()
    assert sorted(row.doc_id or 0 for row in result_rows) == staying
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs.dtypes and {
            row.kept for row in result_rows
        } == {"mine"}
        assert all(
            row.n_chars == len(row.text) for row in result_rows if row.text is not None
        )
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_keeps_lines_sharing_only_a_prefix_without_token_lookup(spark, monkeypatch):
    stored_dfs = []
    original_store = line_templates.stored_large
    monkeypatch.setattr(
        line_templates,
        "stored_large",
        lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1],
    )
    texts = {doc_id: f"It was {random_text(doc_id)}" for doc_id in range(30)}
    deduped_df = corpus_pipeline.deduplicate_lines(spark, documents(spark, texts), "")
    assert collect_by_key(deduped_df, "doc_id", "text") == texts
    (matched_df,) = (df for df in stored_dfs if "line" in df.columns)
    assert matched_df.isEmpty()
