"""Word shingle sets, MinHash signatures and exact Jaccard matching within a bounded block."""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardmetrics.llm.batches import (
    combine,
    expand_group_indices,
    mix64,
    find_run_starts,
    tokenize,
)

SIGNATURE_TOKENS = 128
SUMMARY_SCHEMA = "struct<n_shingles: long, digest: binary, signature: binary>"

_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_CHUNK_SIZE = 2048


def _minhash_signature(shingles: np.ndarray) -> bytes:
    """Return the low 16 bits of each permutation's minimum: all low bytes, then all high bytes."""
    values = shingles.astype(np.uint32)
    minima = np.full(SIGNATURE_TOKENS, 2**32 - 1, np.uint32)
    for offset in range(0, len(values), _CHUNK_SIZE):
        permuted = np.multiply.outer(
            _PERMUTATIONS, values[offset : offset + _CHUNK_SIZE]
        )
        minima = np.minimum(minima, permuted.min(axis=1))
    return minima.astype(np.uint8).tobytes() + (minima >> 8).astype(np.uint8).tobytes()


def to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )


def signature_tokens(signatures: pa.Array) -> np.ndarray:
    """Decode each signature into a row of 16-bit MinHash tokens."""
    low, high = np.hsplit(to_byte_matrix(signatures).astype(np.uint16), 2)
    return high << 8 | low


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    yields one shingle, or none if it has no words. Shingles are stored as 64-bit hashes.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        tokens = tokenize(pc.ascii_lower(texts))
        hashes, bounds = tokens.hashes(), tokens.bounds
        words_left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
        shingles = hashes
        for step in range(1, self.shingle_words):
            shingles = combine(shingles, np.roll(hashes, -step) * (words_left > step))
        sorted_shingles = (
            np.sort(shingles[start:end][: max(1, end - start - self.shingle_words + 1)])
            for start, end in pairwise(bounds)
        )
        return [values[find_run_starts(values)] for values in sorted_shingles]

    def summarize(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, 128-bit digest for equality checks, and signature."""
        shingle_sets = self.sets(texts)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [blake2b(s, digest_size=16).digest() for s in shingle_sets]
            ),
            "signature": pa.array(map(_minhash_signature, shingle_sets), pa.binary()),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def links(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of matching texts in a block, using exact Jaccard similarity."""
        shingle_sets = self.sets(texts)
        sizes = np.array([len(s) for s in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(order))
        text_ids = expand_group_indices(sizes)[0][order][
            np.repeat(doc_freqs > 1, doc_freqs)
        ]
        cols = expand_group_indices(doc_freqs[doc_freqs > 1])[0]

        # Prune candidates: overlap with all other texts is an upper bound on any pairwise overlap.
        shared_counts = np.bincount(text_ids, minlength=len(shingle_sets))
        is_candidate = (100 * shared_counts >= self.min_percent * sizes) & (sizes > 0)
        candidates = np.flatnonzero(is_candidate)
        rows = np.searchsorted(candidates, text_ids[is_candidate[text_ids]])
        cols = cols[is_candidate[text_ids]]
        intersection = np.zeros((len(candidates), len(candidates)))
        for start, end in pairwise([*find_run_starts(cols // _CHUNK_SIZE), len(cols)]):
            incidence = np.zeros((len(candidates), _CHUNK_SIZE), np.float32)
            incidence[rows[start:end], cols[start:end] % _CHUNK_SIZE] = 1
            intersection += incidence @ incidence.T
        union = sizes[candidates, None] + sizes[candidates] - intersection
        left, right = np.nonzero(
            np.triu(100 * intersection >= self.min_percent * union, 1)
        )
        return candidates[left], candidates[right]
