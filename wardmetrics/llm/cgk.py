"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

The CGK embedding is a random walk over a sequence. Each step emits the symbol at the pointer, then
advances the pointer by a random bit determined by the step and that symbol. Sequences misaligned
by an edit soon realign, so a small edit distance maps to a small Hamming distance. Sampling
positions of the embedding then gives an LSH key that similar sequences are likely to share.
"""

from dataclasses import dataclass

import numpy as np

from wardmetrics.llm.batches import combine

SAMPLES_PER_WALK = 8
STEPS_PER_SAMPLE = 3
MAX_WALKS = 1024
CALIBRATION_TRIALS = 1000
_TRAIL_CELLS = 1 << 20


@dataclass(frozen=True)
class Walks:
    """Independent random walks over windows of ``size`` symbols, and the steps sampled from each."""

    size: int
    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(
        cls, window_size: int, num_walks: int, rng: np.random.Generator
    ) -> "Walks":
        """Generate random walks with two steps per symbol, enough to cross the window on average."""
        hash_multipliers = (
            rng.integers(2**64, size=(2 * window_size, num_walks, 1), dtype=np.uint64)
            | 1
        )
        samples = rng.integers(
            2 * window_size, size=(STEPS_PER_SAMPLE, num_walks, SAMPLES_PER_WALK)
        )
        # Sample one step from the first half of the walk, where the pointer is still inside the
        # window, so that no key is all padding.
        samples[0] //= 2
        return cls(window_size, hash_multipliers, samples)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return CGK embeddings indexed by step, walk and window, zero-padded past the window end."""
        num_steps, num_walks, _ = self.coins.shape
        padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
        pointers = np.tile(np.arange(len(windows)) * (self.size + 1), (num_walks, 1))
        embeddings = np.empty((num_steps, *pointers.shape), np.uint64)
        for step, hash_multipliers in enumerate(self.coins):
            embeddings[step] = padded[pointers]
            pointers += (embeddings[step] * hash_multipliers >> 63).view(np.int64)
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of LSH keys for each window, with one key per sample."""
        _, num_walks, samples_per_walk = self.samples.shape
        table_ids = np.arange(num_walks * samples_per_walk, dtype=np.uint64).reshape(
            num_walks, samples_per_walk, 1
        )
        key_batches = []
        for batch in np.array_split(
            windows, 1 + len(windows) * self.coins.size // _TRAIL_CELLS
        ):
            embeddings, keys = self.embed(batch), table_ids
            for steps in self.samples:
                keys = combine(keys, embeddings[steps, np.arange(num_walks)[:, None]])
            key_batches.append(keys.reshape(table_ids.size, -1).T)
        return np.concatenate(key_batches)


def _simulate_edits(
    window_size: int, num_edits: int, rng: np.random.Generator
) -> tuple[list[int], list[int]]:
    """Return a random window and the leading window of a copy with ``num_edits`` random edits."""
    symbols = rng.integers(1, 2**63, window_size + 2 * num_edits).tolist()
    original = symbols[:window_size]
    edited = symbols[: window_size + num_edits]
    positions = np.sort(
        rng.choice(window_size, min(num_edits, window_size), replace=False)
    )[::-1]
    for position, edit_type, new_symbol in zip(
        positions, rng.integers(3, size=num_edits), symbols[window_size + num_edits :]
    ):
        edited[position : position + 1] = (
            [],
            [new_symbol],
            [new_symbol, edited[position]],
        )[edit_type]
    return original, edited[:window_size]


def calibrate_walks(
    window_size: int, num_edits: int, recall: float, seed: int
) -> Walks:
    """Return enough walks to reach the target ``recall`` on simulated pairs with ``num_edits`` edits."""
    rng = np.random.default_rng([seed, window_size])
    trials = np.array(
        [
            _simulate_edits(window_size, num_edits, rng)
            for _ in range(CALIBRATION_TRIALS)
        ],
        np.uint64,
    )
    num_walks = 4
    while num_walks <= MAX_WALKS:
        walks = Walks.draw(window_size, num_walks, rng)
        if (walks.keys(trials[:, 0]) == walks.keys(trials[:, 1])).any(
            axis=1
        ).mean() >= recall:
            return walks
        num_walks *= 2
    raise ValueError(
        f"{num_edits} edits in {window_size} words are too many for a recall of {recall}"
    )


def substring_distance(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``."""
    positions = np.arange(len(text) + 1)
    distances = np.zeros_like(positions)
    for prefix_length, symbol in enumerate(pattern, 1):
        distances[1:] = np.minimum(distances[:-1] + (text != symbol), distances[1:] + 1)
        distances[0] = prefix_length
        distances = np.minimum.accumulate(distances - positions) + positions
    return int(distances.min()), int(distances.argmin())
