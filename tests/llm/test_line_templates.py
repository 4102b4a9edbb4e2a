"""Test that recurring line templates are dropped and prose is preserved."""

from collections import defaultdict

from tests.llm import brute_force
from tests.llm.corpus import documents, random_text, read_sample_column
from tests.support import collect_by_key
from wardmetrics.llm import line_templates, queries
from wardmetrics.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    find_recurring_templates,
)

TREE = TemplateTreeConfig(min_documents=4)


def make_unique_lines(seed):
    return f"It was {random_text(seed, 8)}\n\n{random_text(-seed - 1)}"


TEXTS = {
    i: f"Posted by {random_text(i, 1)} in  the forum\n{make_unique_lines(i)}\n{i}3 people like this\nHome"
    for i in range(4)
}


def test_replaces_variable_fields_with_wildcards(spark):
    assert collect_by_key(
        find_recurring_templates(documents(spark, TEXTS), TREE), "template", "documents"
    ) == {
        "Posted by <*> in the forum": 4,
        "<*> people like this": 4,
        "Home": 4,
    }


def test_duplicate_documents_and_repeats_within_a_document_count_once(spark):
    unchanged_texts = dict.fromkeys(range(10, 20), random_text("copied")) | {
        20: "again\n" * 9
    }
    cleaned_df = drop_template_lines(documents(spark, TEXTS | unchanged_texts), TREE)
    assert (
        collect_by_key(cleaned_df, "doc_id", "text")
        == {doc_id: make_unique_lines(doc_id) for doc_id in TEXTS} | unchanged_texts
    )


def test_keep_first_preserves_lines_in_first_document(spark):
    cleaned_df = drop_template_lines(documents(spark, TEXTS), TREE, keep_first=True)
    expected = dict.fromkeys(TEXTS, [0, 4, 5]) | {0: []}
    assert collect_by_key(cleaned_df, "doc_id", "dropped_lines") == expected


def test_skips_token_matching_for_prose_sharing_only_a_prefix(spark, monkeypatch):
    stored_dfs = []
    original_store = line_templates.stored_large
    monkeypatch.setattr(
        line_templates,
        "stored_large",
        lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1],
    )
    prose_texts = {doc_id: f"It was {random_text(doc_id, 30)}" for doc_id in range(40)}
    byline_texts = {
        doc_id: f"Posted by {random_text(doc_id, 1)} in the forum"
        for doc_id in range(40, 44)
    }
    numeric_texts = {
        doc_id: f"1 2 3 go\n{random_text(doc_id)}" for doc_id in range(44, 48)
    }
    templates_df = find_recurring_templates(
        documents(spark, prose_texts | byline_texts | numeric_texts), TREE
    )
    expected = {"Posted by <*> in the forum": 4, "1 2 3 go": 4}
    assert collect_by_key(templates_df, "template", "documents") == expected
    (matched_df,) = (df for df in stored_dfs if "line" in df.columns)
    assert matched_df.count() == len(byline_texts)


def test_removes_sample_boilerplate_with_few_false_positives(spark, data_dir):
    texts = read_sample_column(data_dir, "documents", "text")
    texts_by_line = defaultdict(set)
    for text in texts.values():
        for line in filter(brute_force.WORD_PATTERN.search, text.split("\n")):
            texts_by_line[line].add(text)
    cleaned_texts = collect_by_key(
        queries.line_dedup(spark, data_dir), "doc_id", "text"
    )
    dropped_lines = texts_by_line.keys() - {
        line for text in cleaned_texts.values() for line in text.split("\n")
    }
    boilerplate = {
        line
        for line, containing_texts in texts_by_line.items()
        if len(containing_texts) >= 10
    }
    assert boilerplate and dropped_lines >= boilerplate
    assert len(dropped_lines - boilerplate) < 0.01 * len(texts_by_line)
