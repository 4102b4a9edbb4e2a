"""Tag text spans with a conditional random field (CRF) over word-shape features.

Each line is one sequence. Labels use BIO encoding: 0 is outside any span, ``2k + 1`` begins a span
of kind ``k``, and ``2k + 2`` continues it.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from wardmetrics.llm.batches import (
    WHITE_SPACE,
    hash_spans,
    find_run_starts,
    tokenize,
    sanitize_utf8,
)
from wardmetrics.llm.crf import Crf, fit_crf

MIN_FEATURE_COUNT = 8

_SEPARATORS = WHITE_SPACE + b"\"'=<>|"
_IS_CLOSING_PUNCTUATION = np.isin(range(256), list(b".,;:!?"))
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_SHAPE_TABLE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_SHAPE_TABLE[list(string.ascii_uppercase.encode())] = ord("A")
_SHAPE_TABLE[list(string.digits.encode())] = ord("0")
_CLASS_BIT_TABLE = np.array(
    [1 << b"aA0@.-:_([+/".find(byte) + 1 for byte in range(256)], np.uint16
)
_LENGTH_BIN_EDGES = [2, 3, 4, 5, 8, 12, 16, 20, 28]

# Context window for each attribute, as offsets from the current token.
_CONTEXT_OFFSETS = {
    "shape": (-1, 0, 1),
    "classes": (0,),
    "sized_classes": (0,),
    "digits": (-1, 0, 1),
    "word": (-2, -1, 0, 1),
}


class _TokenizedLines:
    """Tokens and their attributes for a batch of texts, with trailing punctuation stripped."""

    def __init__(self, texts: pa.Array) -> None:
        data, self.text_starts, starts, ends = tokenize(texts, _SEPARATORS)
        to_trim = np.arange(len(starts))
        while len(to_trim := to_trim[_IS_CLOSING_PUNCTUATION[data[ends[to_trim] - 1]]]):
            to_trim = to_trim[ends[to_trim] - starts[to_trim] > 1]
            ends[to_trim] -= 1
        self.data = data
        self.starts = starts
        self.ends = ends
        line_ends = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        self.lengths = np.diff(line_ends, prepend=0)
        self.line = np.repeat(np.arange(len(line_ends)), self.lengths)

    def attributes(self) -> dict[str, np.ndarray]:
        """Compute the attributes of each token.

        ``shape`` hashes the word shape, e.g. ``Aa-0`` for ``Route-66``. ``classes`` is a bitmask of
        the character classes in that shape.
        """
        shapes = _SHAPE_TABLE.take(self.data)
        spans = np.column_stack([self.starts, self.ends]).ravel()
        run_starts = find_run_starts(shapes)
        short_shapes = shapes[run_starts]
        short_spans = np.searchsorted(run_starts, spans)
        classes = np.bitwise_or.reduceat(_CLASS_BIT_TABLE[short_shapes], short_spans)[
            ::2
        ].astype(np.int64)
        n_digits = np.diff(np.searchsorted(np.flatnonzero(shapes == ord("0")), spans))[
            ::2
        ]
        return {
            "shape": hash_spans(short_shapes, short_spans[::2], short_spans[1::2]),
            "classes": classes,
            "sized_classes": classes << 8
            | np.digitize(self.ends - self.starts, _LENGTH_BIN_EDGES),
            "digits": classes << 8 | np.minimum(n_digits, 20),
            "word": hash_spans(_LOWERCASE_TABLE.take(self.data), self.starts, self.ends)
            * (n_digits == 0),
        }

    def features(self, vocabularies: dict[str, np.ndarray]) -> tuple[np.ndarray, int]:
        """Return feature ids indexed by template and token, and the size of the feature space.

        Each template reserves two extra ids: one for out-of-vocabulary values and one for padding.
        """
        rows, n_features = [], 0
        for name, values in self.attributes().items():
            vocab = vocabularies[name]
            vocab_size = len(vocabularies[name])
            ids = np.searchsorted(vocab, values)
            ids[np.pad(vocab, (0, 1))[ids] != values] = vocab_size
            for offset in _CONTEXT_OFFSETS[name]:
                same_line = (
                    np.roll(np.append(self.line, [-1, -1]), -offset)[:-2] == self.line
                )
                rows.append(
                    n_features
                    + np.where(same_line, np.roll(ids, -offset), vocab_size + 1)
                )
                n_features += vocab_size + 2
        return np.array(rows), n_features

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each byte position to a text index and a code point offset within that text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_ids = np.searchsorted(self.text_starts, positions, "right") - 1
        starts = self.text_starts[text_ids]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return text_ids, positions - starts - n_continuations


@dataclass(frozen=True)
class SpanTagger:
    """A fitted tagger holding the span kinds, attribute vocabularies and CRF model."""

    kinds: list[str]
    known: dict[str, np.ndarray]
    crf: Crf | None

    def tag(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Predict the (kind, start, end) spans of each text, with offsets in code points."""
        lines = _TokenizedLines(texts)
        spans = [[] for _ in range(len(texts))]
        if self.crf is None or not len(lines.starts):
            return spans
        labels = self.crf.viterbi(lines.features(self.known)[0], lines.lengths)
        tagged = np.flatnonzero(labels)
        kind_ids, is_inside = np.divmod(labels[tagged] - 1, 2)
        follows_same_kind = (np.diff(tagged, prepend=-2) == 1) & (
            np.diff(kind_ids, prepend=-1) == 0
        )
        is_start = ~(
            follows_same_kind
            & (is_inside == 1)
            & (np.diff(lines.line[tagged], prepend=-1) == 0)
        )
        text_ids, starts = lines.locate(lines.starts[tagged[is_start]])
        _, ends = lines.locate(lines.ends[tagged[np.roll(is_start, -1)]])
        for text_id, kind_id, start, end in zip(
            text_ids, kind_ids[is_start], starts.tolist(), ends.tolist()
        ):
            spans[text_id].append((self.kinds[kind_id], start, end))
        return spans


def _label_tokens(
    lines: _TokenizedLines, spans: list[list[tuple]], kinds: list[str]
) -> np.ndarray:
    """Assign each token a BIO label based on the spans it overlaps in its text."""
    (text_ids, starts), (_, ends) = lines.locate(lines.starts), lines.locate(lines.ends)
    bounds = np.searchsorted(text_ids, np.arange(len(spans) + 1))
    labels = np.zeros(len(starts), int)
    for low, high, text_spans in zip(bounds, bounds[1:], spans):
        for kind, start, end in text_spans:
            overlapping = low + np.flatnonzero(
                (starts[low:high] < end) & (ends[low:high] > start)
            )
            labels[overlapping] = 2 * kinds.index(kind) + 2
            labels[overlapping[:1]] -= 1
    return labels


def fit_span_tagger(train_df: DataFrame, max_examples: int = 5000) -> SpanTagger:
    """Fit a tagger on sentences in ``text`` with ``spans`` of ``kind``, ``start`` and ``end``.

    At most ``max_examples`` rows are sampled by hash. Null or incomplete spans are ignored. If no
    spans remain, the returned tagger predicts none.
    """
    examples = train_df.select(sanitize_utf8("text").alias("text"), "spans")
    rows = examples.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    raw_spans = [
        [(s.kind, s.start, s.end) for s in filter(None, row.spans or [])]
        for row in rows
    ]
    spans = [
        [span for span in text_spans if None not in span] for text_spans in raw_spans
    ]
    kinds = sorted({kind for text_spans in spans for kind, _, _ in text_spans})
    lines = _TokenizedLines(pa.array([row.text for row in rows], pa.string()))
    if not kinds or not len(lines.starts):
        return SpanTagger([], {}, None)

    vocabularies = {}
    for name, values in lines.attributes().items():
        unique_values, counts = np.unique(values, return_counts=True)
        vocabularies[name] = unique_values[counts >= MIN_FEATURE_COUNT]
    features, n_features = lines.features(vocabularies)
    labels = _label_tokens(lines, spans, kinds)
    crf = fit_crf(features, lines.lengths, labels, n_features, 2 * len(kinds) + 1)
    return SpanTagger(kinds, vocabularies, crf)
