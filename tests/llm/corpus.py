"""Helpers for building small test corpora. All words and documents are synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake.operators.frames import literal_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row text_hash score label features spans start end count first ids tokens partition gone "
    "fingerprint component_id line leaks exceedance severity toxic candidates other_doc_id a.b"
).split()


def words(rng: random.Random, num_words: int) -> list[str]:
    letters = string.ascii_lowercase + "éñ"
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null IDs and text, blank and very long text, and duplicate rows/IDs."""
    rng = random.Random(99)
    duplicate_row = (9_004, random_text(rng, 70))
    return [
        (9_000, None),
        (9_001, ""),
        (9_002, " \t\r\n\n"),
        (9_003, random_text(rng, 200_000)),
        duplicate_row,
        duplicate_row,
        (9_004, random_text(rng, 60)),
        (9_005, "x" * 100_000),
        (9_006, "İß \0 📦\N{COMBINING ACUTE ACCENT} 漢字\N{NO-BREAK SPACE}ΟΔΟΣ"),
        (None, random_text(rng, 80)),
        (None, None),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame in a few partitions, with each conflicting column set to its own name."""
    df = literal_rows(spark, rows, "doc_id long, text string").coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def with_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Extend each row with the extra column values that ``make_documents`` adds."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return literal_rows(spark, rows, "doc_id long, label int")
