"""Split texts into pre-tokens, the segments within which BPE merges are applied.

Which characters match as letters or digits depends on the regex engine's Unicode version. Models
consume text as split by tiktoken, so characters that are too new for its Unicode tables are also
treated as unassigned here, even if the ``regex`` package recognises them.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from wardmetrics.llm.batches import to_binary_array, to_bytes_and_offsets

# Pre-tokenization regex used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _DIGIT, _WHITE_SPACE = range(4)
_NONCHARACTER = 0xFFFF


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _unicode_tables() -> tuple[np.ndarray, dict[int, int]]:
    """Return tiktoken's character class per code point and a translation table for unknown ones."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    unknown_chars = set()
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _DIGIT: r"\p{N}",
        _WHITE_SPACE: r"\s",
    }.items():
        regex_chars = "".join(regex.findall(pattern, all_chars))
        # A tiktoken encoding drops any characters that its pattern does not match.
        encoding = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_chars = encoding.decode(encoding.encode_ordinary(regex_chars))
        char_classes[_code_points(tiktoken_chars)] = char_class
        unknown_chars |= set(regex_chars) - set(tiktoken_chars)
    return char_classes, dict.fromkeys(map(ord, unknown_chars), _NONCHARACTER)


class PreTokenizer:
    """Regex pre-tokenizer with a vectorised fast path for ``SPLIT_PATTERN``."""

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = pattern
        self._classes, self._stand_ins = _unicode_tables()

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens, returned as bytes. Texts must be non-null."""
        if self._pattern != SPLIT_PATTERN:
            return pa.array(
                map(self._matches, texts.to_pylist()), pa.list_(pa.binary())
            )
        data, _ = to_bytes_and_offsets(texts)
        text_offsets = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy()))
        split_offsets = self._cuts(_code_points(data.tobytes().decode()), text_offsets)
        char_byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        pretokens = to_binary_array(data, char_byte_offsets[split_offsets])
        return pa.ListArray.from_arrays(
            np.searchsorted(split_offsets, text_offsets), pretokens
        )

    def _matches(self, text: str) -> list[str]:
        matches = regex.finditer(self._pattern, text.translate(self._stand_ins))
        return [text[match.start() : match.end()] for match in matches]

    def _cuts(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each ``SPLIT_PATTERN`` match, followed by the final end offset.

        A match is a run of one character class, with two exceptions. The last whitespace character
        before other text is split from its run, and is attached to the next run if it is a space.
        An apostrophe that starts a match consumes the following letters that form a contraction.
        """
        char_classes = self._classes[code_points]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

        is_whitespace = char_classes == _WHITE_SPACE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_split[:-2] |= is_last_whitespace
        is_split[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophe_offsets = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
        for contraction in _CONTRACTIONS:
            starts = apostrophe_offsets
            for offset, letter in enumerate(contraction[1:], 1):
                starts = starts[~is_text_boundary[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(letter)]
            is_split[starts + 1], is_split[starts + len(contraction)] = False, True
        return np.flatnonzero(is_split)
