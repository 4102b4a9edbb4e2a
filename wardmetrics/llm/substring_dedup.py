"""Deduplicate long substrings across the corpus using a sharded suffix array.

A window is the ``length`` bytes starting at a position. Only suffixes with equal windows need to be
colocated, so suffixes are sharded by their window's anchor (minimizer): the smallest n-gram hash in
the window. Adjacent windows usually share an anchor and are shuffled together as one text segment.

1. Count anchors without shuffling any text. Most occur once, so their windows have no duplicates.
2. Extract the remaining segments and deduplicate them, keeping the first occurrence.
3. Sort each shard's suffixes with the difference-cover algorithm and compare adjacent prefixes.
4. Repartition skewed anchors, whose text exceeds the shard size, using longer n-grams.

Hashes only determine where bytes are compared. Every removal is based on an exact byte match.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from wardmetrics.llm.batches import (
    combine,
    sliding_uint64,
    expand_group_indices,
    map_batches,
    mix64,
    find_run_starts,
)
from wardmetrics.llm.columns import left_join_by_key, document_key, let, null_to_empty
from wardmetrics.llm.storage import materialize, stored_briefly, stored_large
from wardmetrics.llm.suffix_array import MAX_SYMBOLS, find_duplicate_positions

WINDOWS_PER_CHUNK = 1 << 16

_SEGMENTS_SCHEMA = (
    "array<struct<anchor: long, offset: int, windows: int, periodic: boolean>>"
)
_RANGE_COLUMNS = ["key", "start", "windows"]
_RANGE_SCHEMA = "key struct<id: long, version: int>, start int, windows int"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    ``length`` is the minimum duplicate length to remove. The other fields only affect the plan.
    """

    length: int = 100
    anchor_bytes: int = 32
    shard_bytes: int = 1 << 19

    def __post_init__(self) -> None:
        if not 8 <= self.anchor_bytes <= self.length:
            raise ValueError("anchor_bytes must lie between 8 and length")
        if 3 * self.shard_bytes > MAX_SYMBOLS:
            raise ValueError(f"shard_bytes may be at most {MAX_SYMBOLS // 3}")

    @property
    def grams(self) -> list[int]:
        """The anchor n-gram sizes to try, in order. The last one covers the entire window."""
        return sorted(
            {self.anchor_bytes, (self.anchor_bytes + 2 * self.length) // 3, self.length}
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    hashes = mix64(sliding_uint64(data)[: len(data) - 7])
    covered = 8
    while covered < gram:
        step = min(covered, gram - covered)
        hashes = combine(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _iter_segments(
    data: np.ndarray, length: int, gram: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a text's segments (runs of windows sharing an anchor), one chunk at a time.

    A segment is ``periodic`` if its anchor occurs at multiple positions. Only periodic segments can
    contain internal duplicates. When the anchor covers the entire window, each window is emitted
    separately so that each anchor has one distinct segment.
    """
    for offset in range(0, len(data) - length + 1, WINDOWS_PER_CHUNK):
        hashes = _hash_ngrams(
            data[offset : offset + WINDOWS_PER_CHUNK + length - 1], gram
        )
        packed_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        positions = _sliding_minimum(packed_keys, length - gram + 1).astype(np.uint32)
        anchors = hashes[positions]
        starts = find_run_starts(anchors) if gram < length else np.arange(len(anchors))
        ends = np.append(starts[1:], len(anchors))
        yield anchors[starts], offset + starts, ends - starts, positions[
            starts
        ] != positions[ends - 1]


def _segment_texts(contents: pa.Array, length: int, gram: int) -> pa.Array:
    all_chunks, counts = [(np.empty(0, np.uint64), [], [], [])], [0]
    for content in contents.to_pylist():
        chunks = list(_iter_segments(np.frombuffer(content, np.uint8), length, gram))
        all_chunks += chunks
        counts.append(sum(len(chunk[0]) for chunk in chunks))
    dtypes = {
        "anchor": np.int64,
        "offset": np.int32,
        "windows": np.int32,
        "periodic": bool,
    }
    fields = [
        np.concatenate(parts).astype(dtype)
        for parts, dtype in zip(zip(*all_chunks), dtypes.values())
    ]
    segments = pa.StructArray.from_arrays(fields, list(dtypes))
    return pa.ListArray.from_arrays(np.cumsum(counts), segments)


def _suspects(fragments: DataFrame, length: int, gram: int) -> DataFrame:
    """Return candidate segments, without text, whose anchor occurs more than once in the corpus."""
    segments_col = map_batches(
        partial(_segment_texts, length=length, gram=gram),
        col("content"),
        _SEGMENTS_SCHEMA,
    )
    with stored_briefly(
        fragments.select("key", "base", segments_col.alias("segments"))
    ) as nested:
        segments = nested.select("key", "base", inline("segments"))
        occurrences = F.sum(1 + col("periodic").cast("int")).alias("occurrences")
        shared_anchors = (
            segments.groupBy("anchor").agg(occurrences).filter("occurrences > 1")
        )
        start = (col("base") + col("offset")).alias("start")
        return materialize(
            segments.join(
                materialize(shared_anchors.select("anchor")), "anchor", "left_semi"
            ).select("key", "base", "anchor", start, "windows", "periodic")
        )


def _with_segment_content(
    fragments: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Add each candidate segment's bytes as ``content``."""

    def add_content(segment: Column, content: Column) -> Column:
        start = segment["start"] - col("base") + 1
        size = segment["windows"] + length - 1
        return segment.withField("content", substring(content, start, size))

    segment_list = collect_list(struct("anchor", "start", "windows", "periodic")).alias(
        "segments"
    )
    segments_col = let(
        col("content"),
        lambda data: transform("segments", lambda s: add_content(s, data)),
    )
    joined = fragments.join(
        candidates.groupBy("key", "base").agg(segment_list), ["key", "base"]
    )
    return joined.select("key", inline(segments_col))


@contextmanager
def _deduplicate_segments(segments: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary table with the first occurrence of each distinct segment.

    Segments overlap, so they compress well when written in order. Materializing them releases the
    full-text shuffle files before the segment shuffle starts.
    """
    with ExitStack() as stack:
        with stored_briefly(segments) as staged:
            first = F.min(struct("key", "start")).alias("first")
            grouped = staged.groupBy("anchor", "windows", "periodic", "content").agg(
                first
            )
            deduped = grouped.select(
                "anchor", "first.*", "windows", "periodic", "content"
            )
            deduped = stack.enter_context(stored_briefly(deduped))
        yield deduped


def _iter_shards(
    batches: Iterator[pa.RecordBatch], search: SubstringDedupConfig
) -> Iterator[pa.Table]:
    """Split segments sorted by anchor into shards, keeping each anchor in a single shard."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        sizes = pending["windows"].to_numpy() + search.length - 1
        group_starts = find_run_starts(pending["anchor"].to_numpy())
        bounds = group_starts[
            find_run_starts(
                (np.cumsum(sizes) - sizes)[group_starts] // search.shard_bytes
            )
        ]
        yield from (pending[start:end] for start, end in zip(bounds, bounds[1:]))
        pending = pending[bounds[-1] :]
    if pending is not None:
        yield pending


def _drop_unique_anchors(shard: pa.Table) -> pa.Table:
    """Drop segments whose anchor occurs only once, since no other suffix can match them."""
    sizes = np.diff(find_run_starts(shard["anchor"].to_numpy()), append=len(shard))
    return shard.filter(np.repeat(sizes > 1, sizes) | shard["periodic"].to_numpy())


def _find_repeats_in_shards(
    batches: Iterator[pa.RecordBatch], search: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows that duplicate an earlier window in the same shard."""
    for shard in filter(len, map(_drop_unique_anchors, _iter_shards(batches, search))):
        key = shard["key"].combine_chunks()
        shard = shard.take(
            np.lexsort([shard["start"], key.field("version"), key.field("id")])
        )
        data = np.frombuffer(b"".join(shard["content"].to_pylist()), np.uint8)
        n_windows = shard["windows"].to_numpy()
        segment_ids, offsets = expand_group_indices(n_windows + search.length - 1)
        is_duplicate = find_duplicate_positions(
            data, offsets < n_windows[segment_ids], search.length
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        starts = (
            shard["start"].to_numpy()[segment_ids[run_starts]] + offsets[run_starts]
        )
        keys = shard["key"].take(segment_ids[run_starts])
        ranges = [
            keys,
            starts.astype(np.int32),
            (run_ends - run_starts).astype(np.int32),
        ]
        yield from pa.table(ranges, _RANGE_COLUMNS).to_batches()


def _find_repeated_windows(
    fragments: DataFrame, search: SubstringDedupConfig, grams: list[int]
) -> DataFrame:
    """Return the ranges of windows that duplicate an earlier window in ``fragments``.

    Each fragment holds ``content`` from document ``key``, starting at byte offset ``base``.
    """
    gram, *remaining_grams = grams
    candidates = _suspects(fragments, search.length, gram)
    with _deduplicate_segments(
        _with_segment_content(fragments, candidates, search.length)
    ) as deduped:
        size = F.sum(col("windows") + search.length - 1).alias("size")
        anchor_sizes = deduped.groupBy("anchor").agg(size)
        needs_split = (col("size") > search.shard_bytes) & lit(bool(remaining_grams))
        skewed_anchors = materialize(anchor_sizes.filter(needs_split).select("anchor"))
        shard_duplicates = (
            deduped.join(skewed_anchors, "anchor", "left_anti")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(partial(_find_repeats_in_shards, search=search), _RANGE_SCHEMA)
        )
        duplicate_segments = candidates.join(
            deduped, ["key", "start"], "left_anti"
        ).select(*_RANGE_COLUMNS)
        duplicates = materialize(duplicate_segments.unionByName(shard_duplicates))
        if skewed_anchors.isEmpty():
            return duplicates
        skewed_fragments = deduped.join(
            skewed_anchors, "anchor", "left_semi"
        ).withColumnRenamed("start", "base")
        skewed_fragments = materialize(
            skewed_fragments.select("key", "base", "content")
        )
    return duplicates.unionByName(
        _find_repeated_windows(skewed_fragments, search, remaining_grams)
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The spans must be sorted and must not be nested."""
    last_index = F.size(spans) - 1
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans, lambda span, i: (i == last_index) | (span.end < get(spans, i + 1).start)
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return ``content`` with the given byte spans removed."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(content))
    gaps = zip_with(
        starts, ends, lambda start, end: substring(content, start + 1, end - start)
    )
    return array_join(gaps.cast("array<string>"), "").cast("binary")


def remove_repeats(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte substring that occurred earlier.

    Occurrences are ordered by ``doc_id``, then by byte offset. Substrings are matched against the
    original input, may overlap and never cross document boundaries. Adds:

    - ``removed_spans``: the merged removed ranges, as ``start`` and exclusive ``end`` byte offsets;
    - ``kept_bytes``: the remaining bytes, which may include partial UTF-8 characters.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document; different texts with the same id are ordered by hash. Text is never truncated.
    """
    key = document_key("text")
    content = null_to_empty("text").cast("binary")
    fragments = docs.select(
        key.alias("key"), lit(0).alias("base"), content.alias("content")
    )
    end = col("start") + col("windows") + search.length - 1
    sorted_spans = sort_array(collect_set(struct("start", end.alias("end"))))
    removals = (
        _find_repeated_windows(fragments, search, search.grams)
        .groupBy("key")
        .agg(let(sorted_spans, _merged).alias("removed_spans"))
    )
    spans = col("removed_spans")
    return (
        left_join_by_key(docs, key, stored_large(removals))
        .withColumn("removed_spans", coalesce(spans, array()))
        .withColumn("kept_bytes", let(content, lambda data: _remove_spans(data, spans)))
    )
