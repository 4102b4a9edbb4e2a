"""Per-shard suffix arrays using difference cover modulo 3 (DC3; Kärkkäinen and Sanders, 2003)."""

import numpy as np

from wardmetrics.llm.batches import sliding_uint64

# Three symbols or ranks must fit into one 64-bit sort key.
_FIELD_BITS = 21
MAX_SYMBOLS = (1 << _FIELD_BITS) - 1


def _key(*fields: np.ndarray) -> np.ndarray:
    """Pack the fields into a single integer sort key that preserves tuple ordering."""
    key = fields[0]
    for field in fields[1:]:
        key = key << _FIELD_BITS | field
    return key


def _sort_sample(text: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Sort the sample suffixes by their first three symbols, breaking ties recursively."""
    triples = _key(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    sorted_triples = triples[order]
    ranks = np.empty(len(sample), np.int64)
    ranks[order] = np.cumsum(np.append(True, sorted_triples[1:] != sorted_triples[:-1]))
    return sample[order if ranks.max() == len(sample) else suffix_array(ranks)]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be positive integers."""
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    if max(length, symbols.max()) > MAX_SYMBOLS:
        raise ValueError(f"Neither the length nor any symbol may exceed {MAX_SYMBOLS}")
    text = np.append(symbols, np.zeros(3, np.int64))

    # Terminate the mod-1 half of the sample with an empty suffix if its last triple is unpadded.
    halves = np.arange(1, length + (length % 3 == 1), 3), np.arange(2, length, 3)
    sample = _sort_sample(text, np.concatenate(halves))
    sample = sample[sample < length]
    rank = np.zeros(length + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # To compare a mod-0 suffix with a sample suffix, advance both until they have sample ranks:
    # one position for a mod-1 suffix, two for a mod-2 suffix.
    mod1_keys = _key(text[:length], rank[1 : length + 1])
    mod2_keys = _key(text[:length], text[1 : length + 1], rank[2 : length + 2])
    non_sample = 3 * np.argsort(mod1_keys[::3])
    is_mod1 = sample % 3 == 1
    insert_positions = np.searchsorted(
        mod1_keys[sample[is_mod1]], mod1_keys[non_sample]
    )
    insert_positions += np.searchsorted(
        mod2_keys[sample[~is_mod1]], mod2_keys[non_sample]
    )
    return np.insert(sample, insert_positions, non_sample)


def find_duplicate_positions(
    data: np.ndarray, mask: np.ndarray, length: int
) -> np.ndarray:
    """Flag positions whose ``length``-byte substring also starts at an earlier position.

    Only positions selected by ``mask`` are considered. Suffixes with a common prefix are adjacent
    in the suffix array, so comparing adjacent prefixes groups equal substrings. Every position in a
    group except the earliest is a duplicate.
    """
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[mask[order]]
    chunks = sliding_uint64(data)
    matches = np.arange(1, len(order))
    for offset in range(0, length, 8):
        difference = (
            chunks[order[matches] + offset] ^ chunks[order[matches - 1] + offset]
        )
        matches = matches[difference << 8 * max(0, offset + 8 - length) == 0]
    group_starts = np.delete(np.arange(len(order)), matches)
    is_duplicate = mask.copy()
    is_duplicate[np.minimum.reduceat(order, group_starts)] = False
    return is_duplicate
