"""Reference SQL queries for validating job output against another engine.

Each query is stored next to its job as ``<job>.sql``. The queries target DuckDB, favour simplicity
over scalability, and may use the relations defined in ``typed_tables.sql``.
"""

from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent

# Regexes for parseable values, referenced in the queries as $number and $time.
_TYPE_PATTERNS = {
    "number": r"(?i) *([+-]?(\d+[.]?\d*|[.]\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?) *",
    "time": r" *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d([.]\d{1,9})? *",
}


def with_typed_tables(query: str) -> str:
    """Prepend the typed table definitions so the query only needs views of the source tables."""
    preamble = (_PACKAGE / "typed_tables.sql").read_text(encoding="utf-8")
    return Template(f"{preamble}SELECT * FROM (\n{query})").substitute(_TYPE_PATTERNS)


def load_expected_sql() -> dict[str, str]:
    """Load the reference queries, keyed by job name."""
    files = sorted(_PACKAGE.glob("*/**/*.sql"))
    return {
        file.stem: with_typed_tables(file.read_text(encoding="utf-8")) for file in files
    }
