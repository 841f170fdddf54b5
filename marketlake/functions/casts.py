"""Strict parsers from raw strings to numbers and timestamps.

Spark's built-in casts are too lenient for source data: they accept ``1.5d`` and ``0x1p3`` as numbers
and a bare date as a timestamp. Each parser here validates the format first and returns null for
malformed input. Leading and trailing spaces are allowed. The parsers never raise and do not depend
on the session time zone or ANSI mode.

``number("price")`` returns a Column; ``number.sql("price")`` returns the same expression as a SQL
string, for use in catalog view definitions.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Regexes for parseable values, in syntax that is portable across Java and common databases.
DECIMAL_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
NON_FINITE_PATTERN = "nan|[+-]?inf(?:inity)?"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_SECOND_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = "(?:[.][0-9]{1,9})?"


class ColumnParser:
    """An expression over one string column, available as a Column or a SQL string."""

    def __init__(self, build_sql: Callable[[str], str]):
        self.sql = build_sql
        functools.update_wrapper(self, build_sql)

    def __call__(self, column: str) -> Column:
        return expr(self.sql(column))


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"({text} RLIKE r'^ *+(?:{pattern}) *+\z')"


def _may_be_number(text: str) -> str:
    """Build a predicate that rejects every string a cast to double would wrongly accept.

    The cast is reliable for unpadded, non-hexadecimal strings that end in a digit. This fast path
    covers nearly all values and is several times cheaper than the regex.
    """
    fast_path = (
        f"{text} >= '+' AND contains('0123456789', substring({text}, -1)) "
        f"AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
    )
    pattern = f"{DECIMAL_PATTERN}|(?i:{NON_FINITE_PATTERN})"
    return f"({fast_path} OR {_matches_pattern(text, pattern)})"


def _parse_utc_timestamp(text: str, pattern: str) -> str:
    # Parsing a time zone per row is slow, so whole-second values go through TIMESTAMP_NTZ instead.
    whole_second_ts = (
        f"timestamp_seconds(to_unix_timestamp(TRY_CAST({text} AS TIMESTAMP_NTZ)))"
    )
    fractional_ts = f"TRY_CAST(concat(trim({text}), 'Z') AS TIMESTAMP_LTZ)"
    parsed_ts = f"if(contains({text}, '.'), {fractional_ts}, {whole_second_ts})"
    return f"CASE WHEN {_matches_pattern(text, pattern)} THEN {parsed_ts} END"


@ColumnParser
def checked_number(text: str) -> str:
    """Cast a string that has already passed ``is_number`` to double, skipping validation."""
    return f"TRY_CAST({text} AS DOUBLE)"


@ColumnParser
def number(text: str) -> str:
    """Parse a decimal string, NaN or infinity as a double."""
    return f"CASE WHEN {_may_be_number(text)} THEN {checked_number.sql(text)} END"


@ColumnParser
def is_number(text: str) -> str:
    """Check whether ``number`` can parse the string."""
    return f"({number.sql(text)} IS NOT NULL)"


@ColumnParser
def is_finite_number(text: str) -> str:
    """Return true if ``finite_number`` can parse the string, and false or null otherwise."""
    return f"(abs({number.sql(text)}) < double('inf'))"


@ColumnParser
def finite_number(text: str) -> str:
    """Parse a double that is safe to sum, returning null for NaN and infinities."""
    # Modulo infinity preserves finite values and maps infinities to NaN with a single parse.
    return f"nanvl({number.sql(text)} % double('inf'), double(NULL))"


def _parse_decimal(text: str, precision: int, scale: int, below: str) -> str:
    # Check the magnitude as a double first: rescaling 1e-999999999 exactly would hang.
    has_exponent = f"(contains({text}, 'e') OR contains({text}, 'E'))"
    is_negligible = (
        f"{has_exponent} AND abs({checked_number.sql(text)}) < 1e-{scale + 1}"
    )
    cast_sql = f"TRY_CAST({text} AS DECIMAL({precision}, {scale}))"
    return f"CASE WHEN abs({number.sql(text)}) < {below} THEN if({is_negligible}, 0, {cast_sql}) END"


@ColumnParser
def exact_decimal(text: str) -> str:
    """Parse a ``decimal(38,20)``, rounding extra digits half away from zero."""
    return _parse_decimal(text, 38, 20, below="1e19")


@ColumnParser
def summable_decimal(text: str) -> str:
    """Parse a ``decimal(38,18)``, which leaves headroom to sum amounts without rounding."""
    return _parse_decimal(text, 38, 18, below="1e19")


@ColumnParser
def cents(text: str) -> str:
    """Parse an amount under one billion as integer cents, rounding half away from zero."""
    return f"CAST({_parse_decimal(text, 12, 2, below='1e9')} * 100 AS BIGINT)"


@ColumnParser
def integer(text: str) -> str:
    """Parse a 32-bit integer, rejecting decimal notation such as ``5.0``."""
    return f"CASE WHEN {_matches_pattern(text, _INTEGER_PATTERN)} THEN TRY_CAST({text} AS INT) END"


@ColumnParser
def star_score(text: str) -> str:
    """Parse a single-digit review score from 1 to 5."""
    return f"CASE WHEN trim({text}) IN ('1', '2', '3', '4', '5') THEN TRY_CAST({text} AS INT) END"


@ColumnParser
def timestamp(text: str) -> str:
    """Parse ``YYYY-MM-DD HH:MM:SS[.fraction]`` as UTC, truncating to microseconds."""
    return _parse_utc_timestamp(text, _SECOND_PATTERN + _FRACTION_PATTERN)


@ColumnParser
def whole_second_timestamp(text: str) -> str:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as UTC."""
    return _parse_utc_timestamp(text, _SECOND_PATTERN)
