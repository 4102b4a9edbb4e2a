"""Vectorized NumPy operations on text batches in Spark tasks, avoiding per-word Python objects."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from wardmetrics.llm.columns import null_to_empty

WHITE_SPACE = b" \t\n\v\f\r"
MAX_ARROW_BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``MAX_ARROW_BATCH_BYTES``, unless the session sets its own limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_ARROW_BATCH_BYTES)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(null_to_empty(text))


def _slice_batch(batch: pa.Array) -> list[pa.Array]:
    """Split a batch at row boundaries into contiguous slices averaging about ``SLICE_BYTES``."""
    num_slices = max(1, min(len(batch), batch.nbytes // SLICE_BYTES))
    return [
        batch[start:end]
        for start, end in pairwise(np.arange(num_slices + 1) * len(batch) // num_slices)
    ]


def map_batches(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must return an equal-length array of ``return_type``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [func(batch_slice) for batch_slice in _slice_batch(batch)]
            )

    limit_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic. Marking it nondeterministic only stops the optimizer from
    # duplicating the call in every filter and projection that uses its result.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, measured in elements."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return mix64(first * _GOLDEN_RATIO_64 + second.astype(np.uint64, copy=False))


def expand_group_indices(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within it, given consecutive group sizes."""
    group_idx = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(group_sizes) - group_sizes)[group_idx],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    chunk_counts = (ends - starts + 7) >> 3
    span_idx, chunk_idx = expand_group_indices(chunk_counts)
    chunk_starts = starts[span_idx] + 8 * chunk_idx
    remaining_bytes = ends[span_idx] - chunk_starts
    chunks = (
        sliding_uint64(data)[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        combine(mix64(chunks), remaining_bytes), np.cumsum(chunk_counts) - chunk_counts
    )


class Tokens(NamedTuple):
    """Token spans for a batch of texts, stored in one byte array with a line feed after each text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Token offsets per text: text ``i`` has the tokens in ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_spans(self.data, self.starts, self.ends)


def tokenize(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Tokens:
    """Split non-null texts at ASCII separators, which must include the line feed."""
    terminated_texts = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    text_starts = np.append(0, np.cumsum(pc.binary_length(terminated_texts).to_numpy()))
    data = np.frombuffer(terminated_texts.buffers()[2], np.uint8, text_starts[-1])
    is_token_byte = np.isin(np.arange(256), list(separators), invert=True).take(data)
    boundaries = np.flatnonzero(np.diff(is_token_byte, prepend=False))
    return Tokens(data, text_starts, boundaries[0::2].copy(), boundaries[1::2].copy())
