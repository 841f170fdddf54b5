"""String parsing and normalization. The malformed values are synthetic test data."""

import datetime as dt
import itertools
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from marketlake.functions import casts, text
from marketlake.functions.calendar import utc_day, utc_month
from marketlake.operators.frames import literal_rows
from tests.support import assert_rows, utc


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def reads(spark, configure, request):
    """Return a helper that asserts a parser's output; null and ``invalid_inputs`` must give null."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_parses(parser, expected: dict, invalid_inputs=()) -> None:
        expected = {**expected, **dict.fromkeys([None, *invalid_inputs])}
        raw_df = literal_rows(
            spark, [(raw,) for raw in expected], "raw string"
        ).repartition(1)
        assert_rows(raw_df.select("raw", parser("raw")), expected.items())

    return assert_parses


def test_number(reads):
    reads(
        casts.number,
        {
            "12.50": 12.5,
            " -3 ": -3.0,
            "+.5": 0.5,
            "6.": 6.0,
            "1.2E+2": 120.0,
            "1e999": math.inf,
        }
        | {"nAn": math.nan, " inf": math.inf, "-Infinity": -math.inf},
        [
            "",
            " ",
            "1,5",
            "1.5d",
            "2f",
            "1_000",
            "0x1p3",
            "0X1P3",
            "$1",
            "１２",
            "1２3",
            "-NaN",
        ]
        + ["\t1", "1\n", ".", "e5", "1e", "1.2.3", "1 2"],
    )


def test_number_matches_reference_decimal_pattern(reads):
    pattern = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    candidates = map("".join, itertools.product("01.-e xpd\t", repeat=4))
    expected = {
        raw: float(raw) if pattern.fullmatch(raw) else None for raw in candidates
    }
    reads(casts.number, expected)


def test_finite_number(reads):
    reads(
        casts.finite_number,
        {" 1e308": 1e308, "0": 0.0},
        ["NaN", "inf", "1e999", "1f", ""],
    )


def test_cents_are_exact_and_round_half_away_from_zero(reads):
    reads(
        casts.cents,
        {"1.005": 101, "-1.005": -101, "2.674999999999999999": 267, " 1.2e1 ": 1200}
        | {"999999999.999": 100_000_000_000, "1e-999999999": 0, "0e99": 0, "0.005": 1},
        ["1e9", "-1000000000", "NaN", "inf", "1,5", ""],
    )


def test_exact_decimal_keeps_twenty_decimal_places(reads):
    reads(
        casts.exact_decimal,
        {
            "-23.545621281152680123": Decimal("-23.545621281152680123"),
            "-0.000000000000000000005": Decimal("-1e-20"),
            " -2.35e+1 ": Decimal("-23.5"),
            "999999999999999999.5": Decimal("999999999999999999.5"),
            "1e-999999999": Decimal(0),
        },
        ["1e18", "NaN", "inf", "", "23.5°"],
    )


def test_integer(reads):
    expected = {"10": 10, " +3 ": 3, "007": 7, "-2147483648": -(2**31)}
    reads(casts.integer, expected, ["4.6", "5.0", "2147483648", "", "５", "\t1"])


def test_star_score(reads):
    reads(
        casts.star_score, {"1": 1, " 5 ": 5}, ["0", "6", "05", "+3", "4.0", "\t4", ""]
    )


def test_timestamp(reads):
    reads(
        casts.timestamp,
        {
            "2024-02-29 23:59:59": utc(2024, 2, 29, 23, 59, 59),
            # This hour does not exist in the session time zone (DST gap).
            " 2024-03-10 02:30:00  ": utc(2024, 3, 10, 2, 30),
            "2024-03-10 02:30:00.5": utc(2024, 3, 10, 2, 30, 0, 500_000),
            "1969-12-31 23:59:59.999999999": utc(1969, 12, 31, 23, 59, 59, 999_999),
        },
        [
            "2024-01-01",
            "2024-01-01T00:00:00",
            "2024-01-01 00:00:00Z",
            "2024-1-1 00:00:00",
            "",
        ]
        + ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:60", "now"]
        + [
            "2024-01-01 00:00:00.",
            "2024-01-01 00:00:00.1234567890",
            "2024-01-01 00:00:00\n",
        ],
    )


def test_whole_second_timestamp(reads):
    expected = {"2024-01-01 10:00:00 ": utc(2024, 1, 1, 10)}
    reads(casts.whole_second_timestamp, expected, ["2024-01-01 10:00:00.0"])


def test_day_and_month_truncation_uses_utc(reads):
    days = {
        "2024-03-01 00:00:00": dt.date(2024, 3, 1),
        "1969-12-31 23:59:59.5": dt.date(1969, 12, 31),
    }
    months = {raw: day.replace(day=1) for raw, day in days.items()}
    reads(lambda raw: utc_day(casts.timestamp(raw)), days)
    reads(lambda raw: utc_month(casts.timestamp(raw)), months)


def test_normalization_ignores_case_accents_and_unicode_form(reads):
    spellings = [
        "SÃO  Lúcio ",
        "sa\N{COMBINING TILDE}o lu\N{COMBINING ACUTE ACCENT}cio",
    ]
    expected = {**dict.fromkeys(spellings, "sao lucio"), "Øst\tby": "øst\tby", "": ""}
    reads(lambda raw: text.collapse_spaces(text.normalize_text(raw)), expected)


def test_phrases_do_not_cross_clause_boundaries(spark):
    tokens_df = spark.range(1).select(
        text.tokenize(lit("Llegó ROTO, no sirve 📦")).alias("tokens")
    )
    phrases = ["llego", "roto", "no", "sirve", "llego roto", "no sirve"]
    assert tokens_df.select(text.extract_phrases("tokens")).first()[0] == phrases
