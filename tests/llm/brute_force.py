"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def text_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_substrings(texts: dict, length: int = 100) -> dict:
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def shingles(text: str | None, shingle_size: int) -> set:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_components(vertices, edges) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {vertex: min(component) for vertex, component in components.items()}


def find_near_duplicates(
    texts: dict, shingle_size: int, threshold_pct: int = 80
) -> dict:
    """Return the shingle count and connected component ID for each document ID."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (src, dst)
        for (src, dst), overlap in overlap_counts.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[src]) + len(shingle_sets[dst]) - overlap)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in find_components(shingle_sets, edges).items()
    }


def substring_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def _passes_luhn_check(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or kind == "ip"
                and max(map(int, match[0].split("."))) <= 255
                or kind == "card"
                and 14 <= len(digits) <= 19
                and _passes_luhn_check(digits)
                or kind == "phone"
                and 10 <= len(digits) <= 15
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])
