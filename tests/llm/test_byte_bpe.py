"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import base64
import os
import random
import struct
import sys
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, random_text, read_sample_column
from tests.support import collect_by_key, setting
from wardmetrics.llm import byte_bpe, queries
from wardmetrics.llm.byte_bpe import Vocabulary, decode, encode, round_trip
from wardmetrics.llm.pretokens import SPLIT_PATTERN, PreTokenizer
from wardmetrics.operators.frames import literal_table

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, expected_ids):
    rng = random.Random(6)
    fragments = [
        *" \n\t\r\0\x1c\x85\xa0\u2003\u2581\ufeff",
        "'s",
        "'LL",
        "検査",
        "🙂",
        "e\u0301",
    ]
    fragments += ["٣", "12", "<|endoftext|>", "<unk>", "the", "a" * 40]
    texts = {doc_id: "".join(rng.choices(fragments, k=30)) for doc_id in range(300)}
    texts |= {
        -1: "ab" * 5000,
        -2: "".join(f"a{chr(code_point)} 1" for code_point in range(0x800)),
    }
    vocabulary = Vocabulary.read(queries.VOCABULARY_FILE)
    decoded_df = decode(encode(documents(spark, texts), vocabulary), vocabulary)
    expected = {
        doc_id: (expected_ids(text), text.encode()) for doc_id, text in texts.items()
    }
    assert collect_by_key(decoded_df, "doc_id", "ids", "decoded") == expected


def test_pretokenization_matches_tiktoken_for_every_code_point(spark):
    # Every byte merges with a preceding letter, digit or symbol, except across pre-token boundaries.
    pairs = [bytes([prefix, byte]) for prefix in b"a1!" for byte in range(256)]
    ranks = SINGLE_BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = {
        start: "".join(
            f"a{char}\n1{char}\n!{char}\n" for char in chars[start : start + 4096]
        )
        for start in range(0, len(chars), 4096)
    }
    docs = spark.createDataFrame(texts.items(), "doc_id long, text string")
    encoded = (
        encode(docs, Vocabulary.from_ranks(ranks)).select("doc_id", "ids").toArrow()
    )
    reference_encoder = make_tiktoken_encoder(ranks)
    rows = zip(encoded["doc_id"].to_pylist(), encoded["ids"])
    matching_doc_ids = [
        doc_id
        for doc_id, ids in rows
        if ids.values.to_numpy().tolist() == reference_encoder(texts[doc_id])
    ]
    assert sorted(matching_doc_ids) == sorted(texts)


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.lists(st.text("'stmdrevl \n\xa0é1!🙂", max_size=12), max_size=5))
def test_batch_pretokenization_matches_per_text_regex(texts):
    pretokens = (
        PreTokenizer()
        .split(pa.array(["left out ", *texts])[1:])
        .cast(pa.list_(pa.string()))
    )
    assert pretokens.to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


def test_vocabulary_supports_custom_split_pattern(spark):
    ranks = SINGLE_BYTE_RANKS | {b"12": 256, b"34": 257}
    pattern = r"\p{N}{1,3}|\p{L}+|\s"
    texts = {1: "1234 é!34", 2: "", 3: "a\U00010d50"}
    encoded_df = encode(documents(spark, texts), Vocabulary.from_ranks(ranks, pattern))
    expected = {
        doc_id: make_tiktoken_encoder(ranks, pattern)(text)
        for doc_id, text in texts.items()
    }
    assert collect_by_key(encoded_df, "doc_id", "ids") == expected


def test_pretoken_cache_eviction_does_not_change_ids(spark, expected_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_REMEMBERED_PRETOKENS", 100)
    texts = {doc_id: f"the {random_text(doc_id % 7)}" for doc_id in range(40)}
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        encoded_df = encode(
            documents(spark, texts), Vocabulary.read(queries.VOCABULARY_FILE)
        )
        ids = collect_by_key(encoded_df, "doc_id", "ids")
    assert ids == {doc_id: expected_ids(text) for doc_id, text in texts.items()}


def test_supports_rank_gaps_and_tokens_unreachable_by_merges(spark):
    ranks = SINGLE_BYTE_RANKS | {b"bc": 300, b"ab": 310, b"xyz": 400}
    ids = (
        encode(documents(spark, {1: "abc,xyz,xyzz"}), Vocabulary.from_ranks(ranks))
        .first()
        .ids
    )
    assert ids == make_tiktoken_encoder(ranks)("abc,xyz,xyzz") and 400 in ids


def test_round_trip_returns_ids_as_array_or_packed_bytes(spark):
    docs = documents(spark, {1: "ab", 2: "", 3: None})
    vocabulary = Vocabulary.from_ranks(SINGLE_BYTE_RANKS)
    unpacked, packed = (
        collect_by_key(round_trip(docs, vocabulary, packed), "doc_id", "ids", "decoded")
        for packed in (False, True)
    )
    assert unpacked == {1: ([97, 98], b"ab"), 2: ([], b""), 3: ([], b"")}
    assert packed == {1: (b"a\0\0\0b\0\0\0", b"ab"), 2: (b"", b""), 3: (b"", b"")}


def test_unknown_ids_decode_to_null(spark):
    rows = enumerate([[97], None, [97, 256], [-1], [None]])
    ids_df = literal_table(spark, rows, "n int, ids array<int>")
    actual = collect_by_key(
        decode(ids_df, Vocabulary.from_ranks(SINGLE_BYTE_RANKS)), "n", "decoded"
    )
    assert actual == {0: b"a", 1: b"", 2: None, 3: None, 4: None}


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks({b"a": 0})


def test_sample_digests_match_reference(spark, tiny_dir, expected_ids):
    expected = {}
    for doc_id, text in read_sample_column(tiny_dir, "documents", "text").items():
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected[doc_id] = len(ids), *(
            sha256(payload).hexdigest() for payload in payloads
        )
    result_df = queries.bpe_round_trip(spark, tiny_dir)
    assert collect_by_key(result_df, *result_df.columns) == expected
