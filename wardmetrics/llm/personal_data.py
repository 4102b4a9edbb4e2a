"""Detect and mask personal data (PII) using regexes, then a trained tagger for what they miss."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    struct,
    substr,
    substring,
)

from wardmetrics.llm.batches import map_batches, sanitize_utf8
from wardmetrics.llm.sharing import BroadcastObject
from wardmetrics.llm.span_tagger import SpanTagger

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_email(text: str) -> bool:
    return "@" in text


def _is_ipv4_address(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card_number(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


# Regex and validator for each kind of PII. The email regex also consumes words without a domain,
# and the IP regex never starts inside a number, which keeps both linear in the text length.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
# Cheap prefilters: each full pattern only runs on texts that match its prefilter.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "([0-9][ -]?){14}",
    "phone": r"\+[0-9]",
}


def _iter_pattern_spans(text: str, kinds: list[str]) -> Iterator[tuple[str, int, int]]:
    for kind in kinds:
        pattern, is_valid = PATTERNS[kind]
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _merge_spans(
    text: str, kinds: list[str], tagger_spans: list[tuple[str, int, int]]
) -> list[tuple]:
    """Return all regex spans and any valid tagger spans not overlapping them, sorted by start."""
    spans = [(*span, True) for span in _iter_pattern_spans(text, kinds)]
    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in tagger_spans:
        if not any(covered[start:end]) and (
            kind != "card" or _is_card_number(text[start:end])
        ):
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: span[1])


def _find_spans(texts: pa.Array, tagger: SpanTagger) -> pa.Array:
    prefilter_hits = {
        kind: pc.match_substring_regex(texts, _PREFILTER_PATTERNS[kind]).to_pylist()
        for kind in PATTERNS
    }
    spans_per_text = []
    for idx, tagger_spans in enumerate(tagger.tag(texts)):
        kinds = [kind for kind, hits in prefilter_hits.items() if hits[idx]]
        spans_per_text.append(
            _merge_spans(texts[idx].as_py(), kinds, tagger_spans)
            if kinds or tagger_spans
            else []
        )
    return pa.array(spans_per_text, pa.list_(_SPAN_ARROW_TYPE))


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` of each PII match.

    Email addresses, IPv4 addresses, card numbers and international phone numbers are matched left
    to right, independently for each kind, and have ``by_pattern`` set. Matches that fail validation
    are dropped. Tagger spans are added if they do not overlap a regex match, and tagged card
    numbers must pass the same validation. Offsets are in code points. Spans are sorted by start,
    then by kind in the order listed above.

    Null and empty texts have no spans. Reads only ``text``, without truncation or a shuffle.
    """
    broadcast_tagger = BroadcastObject(docs.sparkSession, tagger)
    spans = map_batches(
        lambda texts: _find_spans(texts, broadcast_tagger.value),
        sanitize_utf8("text"),
        _SPANS_SCHEMA,
    )
    return docs.withColumn("spans", spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder such as ``[email]``. Nulls are preserved."""

    def make_state(masked_text: Column, offset: Column) -> Column:
        return struct(masked_text.alias("done"), offset.cast("int").alias("place"))

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(
            text, acc.place + 1, (span.start - acc.place).cast("int")
        )
        masked_text = concat(acc.done, preceding_text, lit("["), span.kind, lit("]"))
        return make_state(masked_text, greatest(acc.place, span.end))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.done, substr(text, acc.place + 1))

    return aggregate(spans, make_state(lit(""), lit(0)), mask_span, append_remainder)
