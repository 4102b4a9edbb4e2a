"""SQL expressions that parse raw extract strings into typed values.

They are SQL strings rather than ``Column`` objects so that DataFrames and catalog views can share
one definition. None depends on the session's time zone or ANSI setting.
"""

from dataclasses import dataclass

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?"
_UTC_TIME_PATTERN = "T[0-9][0-9]:[0-9][0-9]:[0-9][0-9]Z"
_TIMEZONE_PATTERN = "Z|[+-][0-9]{2}(?::?[0-9]{2})?"
_DECIMAL_PATTERN = "^ *[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *$"


@dataclass(frozen=True)
class ValueType:
    """A data type with a SQL template that parses ``<text>`` and returns null on failure."""

    name: str
    template: str

    def or_null(self, column: str) -> str:
        """Build SQL to parse the column; empty and unparseable values both become null."""
        return self.template.replace("<text>", f"`{column}`")

    def or_fail(self, column: str) -> str:
        """Build SQL to parse the column; empty values become null and unparseable ones fail the job."""
        error_sql = f"raise_error(concat('Unreadable {self.name} in column {column}: ', `{column}`))"
        return (
            f"coalesce({self.or_null(column)}, if(`{column}` <> '', {error_sql}, NULL))"
        )


TEXT = ValueType("text", "if(<text> = '', NULL, <text>)")

DATE = ValueType(
    "date", f"try_cast(if(<text> RLIKE '^{_DATE_PATTERN}$', <text>, NULL) AS DATE)"
)

# Timestamps are parsed as wall-clock time: a time zone suffix is dropped, never applied. Nearly all
# look like 2019-03-10T02:30:00Z, so that format gets a fast path that avoids regexp_extract.
TIMESTAMP = ValueType(
    "time",
    f"try_cast(if(<text> RLIKE '^{_DATE_PATTERN}{_UTC_TIME_PATTERN}$', substring(<text>, 1, 19), "
    f"regexp_extract(<text>, '^({_DATE_PATTERN}(?:{_TIME_PATTERN})?)(?:{_TIMEZONE_PATTERN})?$', 1)) AS TIMESTAMP_NTZ)",
)

INTEGER = ValueType("whole number", "try_cast(<text> AS INT)")

# A plain cast accepts NaN and Infinity, which would corrupt max(), and overflows 1e999 to Infinity.
DOUBLE = ValueType(
    "number",
    f"nullif(nullif(try_cast(if(<text> RLIKE '{_DECIMAL_PATTERN}', <text>, NULL) AS DOUBLE), "
    "double('Infinity')), double('-Infinity'))",
)

MONEY_TYPE = "decimal(38,6)"
DECIMAL_AMOUNT = ValueType(
    "amount",
    f"try_cast(if(<text> RLIKE '{_DECIMAL_PATTERN}', <text>, NULL) AS {MONEY_TYPE})",
)
