"""Parse a column of CSV text into records and fields.

The dialect is RFC 4180: commas, double-quoted fields with quotes doubled, LF or CRLF line endings,
and line breaks allowed inside quotes. ``from_csv`` needs a schema up front, so it cannot parse
text whose schema is known only from its own header. The regexes use possessive quantifiers for
linear time and constant stack usage on long fields. A field's characters are matched greedily inside
a possessive or atomic group, which is much faster in Java than a possessive character class.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n|\z))++'
_FIELD_AND_COMMA_PATTERN = r'((?:[^",]+|"(?>[^"]*)")*+),'
_STRICT_FIELD_PATTERN = r'(?>"(?:[^"]+|"")*+"|[^",]*)'


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def is_well_formed_record(record: Column, num_fields: int | None = None) -> Column:
    """Check that each field is quote-free or fully quoted, and the count is ``num_fields`` if set."""
    quantifier = "*" if num_fields is None else f"{{{num_fields - 1}}}"
    is_valid_unquoted = (
        lit(True)
        if num_fields is None
        else _count_occurrences(record, ",") == num_fields - 1
    )
    is_valid_quoted = record.rlike(
        rf"^{_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN}){quantifier}+\z"
    )
    return when(record.contains('"'), is_valid_quoted).otherwise(is_valid_unquoted)


def has_unbalanced_quotes(text: Column) -> Column:
    """Check whether the text contains an odd number of double quotes."""
    return _count_occurrences(text, '"') % 2 == 1


def split_records(text: Column) -> Column:
    """Split text into records, dropping line endings, blank lines and a leading byte order mark."""
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return regexp_extract_all(without_bom, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving any quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote_field_sql(field: str) -> str:
    """Build SQL to unquote and unescape a field. An empty field, quoted or not, becomes null."""
    unquoted = f"substr({field}, 2, length({field}) - 2)"
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                    WHEN startswith({field}, '"') AND endswith({field}, '"')
                        THEN replace({unquoted}, '""', '"')
                    ELSE {field} END"""


def column_names(header_sql: str) -> Column:
    """Unquote and lowercase an array of header fields, given as a SQL expression."""
    name_sql = f"translate({unquote_field_sql('field')}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return expr(f"transform({header_sql}, field -> {name_sql})")
