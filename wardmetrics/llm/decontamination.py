"""Detect documents that contain an exact or fuzzy match of a benchmark item.

Items of similar length share an index of hash keys from repeated CGK walks. Each item-sized
candidate window in a document is hashed the same way, and collisions are verified by exact
word-level edit distance. The index is broadcast in blocks, so the search only scans the corpus.
Items too short for fuzzy matching are matched exactly and reported separately.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    size,
    sort_array,
    when,
)

from wardmetrics.llm.batches import (
    combine,
    expand_group_indices,
    map_batches,
    find_run_starts,
    tokenize,
    sanitize_utf8,
)
from wardmetrics.llm.cgk import Walks, calibrate_walks, substring_distance
from wardmetrics.llm.columns import left_join_by_key, document_key
from wardmetrics.llm.sharing import BroadcastObject
from wardmetrics.llm.storage import materialize
from wardmetrics.operators.frames import union_all

MAX_PART_WORDS = 64
SIZE_CLASS_RATIO = 1.2
WINDOWS_PER_LOOKUP = 2048

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_LEAKS_SCHEMA = "array<struct<item_id: long, edit_distance: long, end_word: long, is_short: boolean>>"
_LEAK_ARROW_TYPE = pa.struct(
    dict.fromkeys(("item_id", "edit_distance", "end_word"), pa.int64())
    | {"is_short": pa.bool_()}
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and target recall for matching benchmark items.

    Up to ``max_edit_percent`` of an item's words may be inserted, deleted or replaced. ``recall``
    applies to matches with that many edits at random positions; exact matches are always found.
    Items shorter than ``min_words`` can occur by chance and are not evidence of contamination, so
    they are only matched exactly and are reported separately. At most ``block_chars`` characters
    of the benchmark, plus one item, are indexed and broadcast at a time.
    """

    max_edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 5
    block_chars: int = 4 << 20
    seed: int = 0

    def edits(self, n_words: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance allowed for an item of ``n_words`` words."""
        return n_words * self.max_edit_percent // 100


def _hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated word hashes and per-text offsets, ignoring case and punctuation."""
    normalized = pa.array([text.casefold() for text in texts], pa.string())
    normalized = pc.replace_substring_regex(
        normalized, _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    tokens = tokenize(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 "),
        _SEPARATORS,
    )
    return tokens.hashes(), tokens.bounds


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    return combine(word_hashes[:-1], word_hashes[1:]).view(np.int64)


class _HashFilter:
    """A single-hash Bloom filter with a false positive rate of at most ``1 / slots_per_hash``."""

    def __init__(self, hashes: np.ndarray, slots_per_hash: int) -> None:
        self._slots = np.zeros(1 << (slots_per_hash * len(hashes)).bit_length(), bool)
        self._slots[hashes & len(self._slots) - 1] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self._slots.take(hashes & len(self._slots) - 1)


def _hash_item_bigrams(bigrams: np.ndarray, item_offsets: np.ndarray) -> np.ndarray:
    """Salt each bigram hash with its item's starting word offset in the benchmark."""
    return combine(bigrams.view(np.uint64), item_offsets).view(np.int64)


@dataclass(frozen=True)
class _SizeClass:
    """An index from CGK keys to benchmark word offsets, for items of similar length.

    An edit destroys at most two bigrams, so a match contains at least ``min_pairs`` of its item's
    bigrams within ``reach`` words. This allows two prefilters: windows with too few bigrams from
    the size class skip embedding, and collisions with too few from the item skip verification.
    """

    walks: Walks
    keys: np.ndarray
    origins: np.ndarray
    class_pairs: _HashFilter
    item_pairs: _HashFilter
    min_pairs: int
    reach: int

    @classmethod
    def build(
        cls, word_hashes: np.ndarray, spans: np.ndarray, config: MatchConfig
    ) -> "_SizeClass":
        starts = spans[:, 0]
        lengths = spans[:, 1] - spans[:, 0]
        allowed_edits = config.edits(lengths)
        walks = calibrate_walks(
            lengths.min(), allowed_edits.max(), config.recall, config.seed
        )
        keys = walks.keys(word_hashes[starts[:, None] + np.arange(walks.size)])
        order = np.argsort(keys, axis=None)
        bigrams = np.concatenate(
            [_hash_bigrams(word_hashes[start:end]) for start, end in spans]
        )
        filters = _HashFilter(bigrams, 32), _HashFilter(
            _hash_item_bigrams(bigrams, np.repeat(starts, lengths - 1)), 8
        )
        item_offsets = starts[order // keys.shape[1]].astype(np.int32)
        min_bigrams = (lengths - 1 - 2 * allowed_edits).min()
        max_span = (lengths + allowed_edits).max()
        return cls(
            walks, keys.ravel()[order], item_offsets, *filters, min_bigrams, max_span
        )

    def collisions(
        self, word_hashes: np.ndarray, bigrams: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield [text index, window start, benchmark offset] for each candidate key collision."""
        in_class = np.pad(self.class_pairs.passes(bigrams), (1, self.reach))
        prefix_sums = np.cumsum(in_class, dtype=np.int32)
        is_candidate = (
            prefix_sums[self.reach :] - prefix_sums[: -self.reach] >= self.min_pairs
        )
        candidate_starts = np.flatnonzero(is_candidate[: len(word_hashes)])
        for batch_start in range(0, len(candidate_starts), WINDOWS_PER_LOOKUP):
            starts = candidate_starts[batch_start : batch_start + WINDOWS_PER_LOOKUP]
            text_idx = np.searchsorted(bounds, starts, "right") - 1
            positions = starts[:, None] + np.arange(self.walks.size)
            in_bounds = positions < bounds[text_idx + 1, None]
            hits = self._look_up(
                self.walks.keys(word_hashes.take(positions, mode="clip") * in_bounds)
            )
            for hit_batch in np.array_split(hits, 1 + len(hits) // WINDOWS_PER_LOOKUP):
                window_idx, item_offsets = np.divmod(hit_batch, 1 << 32)
                window_bigrams = bigrams.take(
                    starts[window_idx, None] + np.arange(self.reach), mode="clip"
                )
                overlap = self.item_pairs.passes(
                    _hash_item_bigrams(window_bigrams, item_offsets[:, None])
                ).sum(axis=1)
                candidates = np.column_stack(
                    [text_idx[window_idx], starts[window_idx], item_offsets]
                )
                yield from candidates[overlap >= self.min_pairs].tolist()

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return distinct (row, benchmark offset) pairs that share a key, packed into integers."""
        low = np.searchsorted(self.keys, keys)
        is_hit = self.keys.take(low, mode="clip") == keys
        rows, low = np.nonzero(is_hit)[0], low[is_hit]
        key_idx, run_offset = expand_group_indices(
            np.searchsorted(self.keys, keys[is_hit], "right") - low
        )
        hits = np.sort(rows[key_idx] << 32 | self.origins[low[key_idx] + run_offset])
        return hits[find_run_starts(hits)]


class _ShortItemIndex:
    """An exact-match index of equal-length items, each given as a row of word hashes."""

    def __init__(self, item_idx: np.ndarray, word_hashes: np.ndarray) -> None:
        keys = reduce(combine, word_hashes.T).view(np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = item_idx[order]
        self.words = word_hashes[order]
        self.sieve = _HashFilter(keys, 32)

    def copies(self, word_hashes: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Return [text index, item index, exclusive end] for each item's first match per text."""
        n_words = self.words.shape[1]
        if len(word_hashes) < n_words:
            return []
        windows = np.lib.stride_tricks.sliding_window_view(word_hashes, n_words)
        keys = reduce(combine, windows.T).view(np.int64)
        starts = np.flatnonzero(self.sieve.passes(keys))
        low, high = (
            np.searchsorted(self.keys, keys[starts], side) for side in ("left", "right")
        )
        hit_idx, run_offset = expand_group_indices(high - low)
        starts, rows = starts[hit_idx], low[hit_idx] + run_offset
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        is_match = (windows[starts] == self.words[rows]).all(axis=1)
        matches = np.column_stack(
            [text_idx, self.items[rows], starts + n_words - bounds[text_idx]]
        )
        matches = matches[is_match & (starts + n_words <= bounds[text_idx + 1])]
        return matches[
            np.unique(matches[:, 0] << 32 | matches[:, 1], return_index=True)[1]
        ].tolist()


def _find_best_match(
    item: np.ndarray, text: np.ndarray, candidate_starts: set[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match near any candidate start."""
    starts = np.array(sorted(candidate_starts))
    matches = []
    for cluster in np.split(
        starts, np.flatnonzero(np.diff(starts) > 3 * len(item)) + 1
    ):
        window_start = max(0, cluster[0] - len(item))
        distance, end = substring_distance(
            item, text[window_start : cluster[-1] + 2 * len(item)]
        )
        matches.append((distance, window_start + end))
    return min(matches)


class _ItemIndex:
    """A search index over one block of benchmark items.

    Long items are indexed in parts, since at least one part has no more than its proportional
    share of the edits. Matches are always verified against the full item.
    """

    def __init__(self, items: list[tuple[int, str]], config: MatchConfig) -> None:
        self.matching = config
        self.item_ids = [item_id for item_id, _ in items]
        self.symbols, self.bounds = _hash_words([text for _, text in items])
        spans_by_class = defaultdict(list)
        for start, end in pairwise(self.bounds):
            if end - start >= max(1, config.min_words):
                n_parts = ceil((end - start) / MAX_PART_WORDS)
                for low, high in pairwise(
                    start + np.arange(n_parts + 1) * (end - start) // n_parts
                ):
                    spans_by_class[int(log(high - low, SIZE_CLASS_RATIO))].append(
                        (low, high)
                    )
        self.classes = [
            _SizeClass.build(self.symbols, np.array(spans), config)
            for spans in spans_by_class.values()
        ]
        self.short, lengths = [], np.diff(self.bounds)
        for n_words in np.unique(lengths[(lengths > 0) & (lengths < config.min_words)]):
            item_idx = np.flatnonzero(lengths == n_words)
            word_hashes = self.symbols[self.bounds[item_idx, None] + np.arange(n_words)]
            self.short.append(_ShortItemIndex(item_idx, word_hashes))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the verified leaks and exact short-item matches for each text."""
        word_hashes, bounds = _hash_words(texts.to_pylist())
        bigrams = _hash_bigrams(np.pad(word_hashes, (0, 1)))
        candidates = defaultdict(set)
        for size_class in self.classes:
            for text_idx, start, part_offset in size_class.collisions(
                word_hashes, bigrams, bounds
            ):
                item_idx = self.bounds.searchsorted(part_offset, "right") - 1
                candidates[text_idx, item_idx].add(
                    start - bounds[text_idx] - (part_offset - self.bounds[item_idx])
                )

        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in candidates.items():
            item_hashes = self.symbols[
                self.bounds[item_idx] : self.bounds[item_idx + 1]
            ]
            distance, end = _find_best_match(
                item_hashes,
                word_hashes[bounds[text_idx] : bounds[text_idx + 1]],
                starts,
            )
            if distance <= self.matching.edits(len(item_hashes)):
                leaks[text_idx].append((self.item_ids[item_idx], distance, end, False))
        for short_index in self.short:
            for text_idx, item_idx, end in short_index.copies(word_hashes, bounds):
                leaks[text_idx].append((self.item_ids[item_idx], 0, end, True))
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    """Yield deduplicated benchmark items in deterministic order, as one or more blocks."""
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    block, n_chars = [], 0
    for item_id, text in (
        items_df.distinct().orderBy("item_id", "text").toLocalIterator()
    ):
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text) + 1
    yield block


def _find_leaks(docs: DataFrame, index: _ItemIndex) -> DataFrame:
    broadcast_index = BroadcastObject(docs.sparkSession, index)
    leaks_col = map_batches(
        lambda texts: broadcast_index.value.search(texts),
        sanitize_utf8("text"),
        _LEAKS_SCHEMA,
    )
    leaks_df = docs.select(document_key("text").alias("key"), leaks_col.alias("leaks"))
    return materialize(leaks_df.select("key", explode("leaks").alias("leak")))


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag documents that contain a benchmark item anywhere in their ``text``.

    ``benchmark`` must have ``item_id`` and ``text`` columns.

    Adds ``contaminated`` and ``leaks``, which lists each matched item's id, word-level
    ``edit_distance`` and exclusive end offset in words. Matching ignores case and punctuation, and
    treats each character as a word in scripts written without spaces.

    Also adds ``short_matches`` with the same schema, holding the first exact match of each item
    shorter than ``min_words``. These alone do not mark a document as contaminated.

    Null and empty documents are never flagged, and null and empty items match nothing. An empty
    benchmark flags no documents. Items are deduplicated; null and duplicate ids are allowed.
    """
    blocks = _iter_benchmark_blocks(benchmark, config.block_chars)
    leaks_df = union_all(
        [_find_leaks(docs, _ItemIndex(block, config)) for block in blocks]
    )
    leak = col("leak").dropFields("is_short")
    is_short = col("leak.is_short")
    match_cols = {"leaks": when(~is_short, leak), "short_matches": when(is_short, leak)}
    aggs = [
        sort_array(collect_set(expr)).alias(name) for name, expr in match_cols.items()
    ]
    return (
        left_join_by_key(
            docs, document_key("text"), materialize(leaks_df.groupBy("key").agg(*aggs))
        )
        .withColumns({name: coalesce(name, array()) for name in match_cols})
        .withColumn("contaminated", size("leaks") > 0)
    )
