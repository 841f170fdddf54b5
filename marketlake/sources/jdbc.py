"""Read tables directly from an operational database over JDBC."""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from marketlake import schemas
from marketlake.functions import casts
from marketlake.sources.base import Source
from marketlake.sources.sql_text import identifier, literal, unique_name

_TABLE_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_LOWER_CASE_NUMBER_PATTERN = (
    f"^ *(?:{casts.DECIMAL_PATTERN}|{casts.NON_FINITE_PATTERN}) *$"
)


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax.

    ``regex_test`` matches ``{text}`` against a ``{pattern}``, if regexes are supported. Many
    databases ignore case or trailing spaces when comparing strings; ``tell_apart`` is an expression
    that distinguishes such strings, or None if comparisons are exact. ``nth_row`` is the clause
    after ORDER BY that selects the single row at offset ``{skipped}``. ``escape`` is the character
    that escapes a quote in a string literal.
    """

    quote: str = '"'
    regex_test: str | None = None
    tell_apart: str | None = "LENGTH({text})"
    nth_row: str = "OFFSET {skipped} ROWS FETCH FIRST 1 ROWS ONLY"
    escape: str = "'"

    def literal(self, text: str) -> str:
        escaped = (self.escape + c if c in ("'", self.escape) else c for c in text)
        return f"'{''.join(escaped)}'"

    def name(self, *parts: str) -> str:
        quote = self.quote
        return ".".join(
            quote + part.replace(quote, quote * 2) + quote for part in parts
        )


_LIMIT_OFFSET_CLAUSE = "LIMIT 1 OFFSET {skipped}"

# Keyed by JDBC subprotocol, the part of the URL that follows "jdbc:".
DIALECTS = {
    "postgresql": Dialect('"', "{text} ~ '{pattern}'", tell_apart=None),
    "mysql": Dialect(
        "`",
        "REGEXP_LIKE({text}, '{pattern}')",
        "HEX({text})",
        _LIMIT_OFFSET_CLAUSE,
        "\\",
    ),
    "cloudspanner": Dialect(
        "`", "REGEXP_CONTAINS({text}, '{pattern}')", None, _LIMIT_OFFSET_CLAUSE, "\\"
    ),
}


def build_range_predicates(
    column: str, bounds: Sequence[str | int], to_literal: Callable[[str], str]
) -> list[str]:
    """Build predicates that assign every column value, including null, to exactly one partition.

    Range predicates, unlike hash predicates, can use an index.
    """
    bounds = [
        to_literal(bound) if isinstance(bound, str) else str(bound) for bound in bounds
    ]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in itertools.pairwise(bounds)
    ]
    return [
        f"({column} < {bounds[0]} OR {column} IS NULL)",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


def _is_partitionable(column: StructField) -> bool:
    """Return whether the column has an integer type or a string type that databases can sort."""
    is_large_object = column.metadata.get("jdbcClientType", "").upper() in (
        "CLOB",
        "LONG VARCHAR",
    )
    return (
        isinstance(column.dataType, IntegralType | StringType) and not is_large_object
    )


class JdbcSource(Source):
    """A source backed by one database schema, read over ``slices`` parallel connections.

    Reads are range-partitioned on a table's first string or integer column, with bounds queried
    from the database to balance row counts. The database is registered as a Spark catalog in the
    session, so filters and projections are pushed down and published views contain no credentials.
    Other sessions can read those views once they register the same URL.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. ``table_names`` maps
    this package's table names to the database's where they differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        *,
        schema: str | None = None,
        options: Mapping[str, str] | None = None,
        table_names: Mapping[str, str] | None = None,
        slices: int = 8,
        dialect: Dialect | None = None,
    ):
        if not url.startswith("jdbc:"):
            raise ValueError("a database URL must start with 'jdbc:'")
        super().__init__(spark)
        self._url = url
        self._namespace = (schema,) if schema else ()
        # Without a fetch size, some JDBC drivers buffer a partition's entire result set in memory.
        self._options = {"fetchsize": "10000", **(options or {})}
        self._table_names = dict(table_names or {})
        self._slices = slices
        self._dialect = dialect or DIALECTS.get(url.split(":")[1], Dialect())
        self._catalog = unique_name("database", url)
        self._known_cuts: dict[tuple[str, str], list] = {}
        spark.conf.set(f"spark.sql.catalog.{self._catalog}", _TABLE_CATALOG)
        for option, value in {**self._options, "url": url}.items():
            spark.conf.set(f"spark.sql.catalog.{self._catalog}.{option}", value)

    def _name_parts(self, name: str) -> tuple[str, ...]:
        return (*self._namespace, self._table_names.get(name, name))

    def _cuts(self, relation: str, column: str) -> list[str | int]:
        """Return partition bounds that split the rows evenly, in the database's sort order."""
        if (relation, column) not in self._known_cuts:
            key = self._dialect.name(column)
            count = self.query(f"SELECT COUNT({key}) AS n FROM {relation}").first()[0]
            offsets = {
                index * int(count) // self._slices for index in range(self._slices)
            } - {0}
            sorted_sql = (
                f"SELECT {key} FROM {relation} WHERE {key} IS NOT NULL ORDER BY {key}"
            )
            clauses = (
                self._dialect.nth_row.format(skipped=offset)
                for offset in sorted(offsets)
            )
            bounds = (
                row[0]
                for clause in clauses
                for row in self.query(f"{sorted_sql} {clause}").take(1)
            )
            self._known_cuts[relation, column] = list(dict.fromkeys(bounds))
        return self._known_cuts[relation, column]

    def own_schema(self, name: str) -> StructType:
        return self.spark.table(
            identifier(self._catalog, *self._name_parts(name))
        ).schema

    def stored_relation(self, name: str) -> str:
        table = identifier(self._catalog, *self._name_parts(name))
        key = next(
            (
                column.name
                for column in self.own_schema(name)
                if _is_partitionable(column)
            ),
            None,
        )
        if key is None:
            return table
        bounds = self._cuts(self._dialect.name(*self._name_parts(name)), key)
        predicates = build_range_predicates(identifier(key), bounds, literal)
        return (
            "("
            + " UNION ALL ".join(f"SELECT * FROM {table} WHERE {p}" for p in predicates)
            + ")"
        )

    def relation(self, name: str) -> str:
        if self._dialect.tell_apart is None:
            return super().relation(name)
        # repeat(text, 1) is a no-op that blocks predicate pushdown. String comparisons therefore
        # run in Spark, where they are exact, while null checks are still pushed down.
        columns = ", ".join(
            (
                f"repeat({column.name}, 1) AS {column.name}"
                if column.dataType == StringType()
                else column.name
            )
            for column in schemas.TABLES[name]
        )
        return f"(SELECT {columns} FROM {super().relation(name)}) AS {name}"

    def query(
        self, sql: str, slice_by: str | None = None, cut_as: str | None = None
    ) -> DataFrame:
        """Run SQL in the database, in parallel over balanced ranges of ``slice_by`` if given.

        Partition bounds are computed from the result, or more cheaply from the table ``cut_as``.
        """
        subquery = f"({sql}) remote_rows"
        predicates = None
        if slice_by:
            bounds_relation = (
                self._dialect.name(*self._name_parts(cut_as)) if cut_as else subquery
            )
            bounds = self._cuts(bounds_relation, slice_by)
            predicates = build_range_predicates(
                self._dialect.name(slice_by), bounds, self._dialect.literal
            )
        reader = self.spark.read
        return reader.jdbc(
            self._url, subquery, predicates=predicates, properties=self._options
        )

    def count_by(
        self, name: str, key: str, *, present: Sequence[str], numeric: str
    ) -> DataFrame:
        quote_name = self._dialect.name
        regex_template = self._dialect.regex_test
        exact_key_template = self._dialect.tell_apart
        conditions = [f"{quote_name(column)} IS NOT NULL" for column in (key, *present)]

        def query_counts(*group_by: str) -> DataFrame:
            columns = [quote_name(column) for column in group_by]
            exact_keys = [
                exact_key_template.format(text=column)
                for column in columns
                if exact_key_template
            ]
            return self.query(
                f"SELECT {', '.join(columns)}, COUNT(*) AS {quote_name('row_count')} "
                f"FROM {quote_name(*self._name_parts(name))} "
                f"WHERE {' AND '.join(conditions)} GROUP BY {', '.join(columns + exact_keys)}",
                slice_by=key,
                cut_as=name,
            )

        if regex_template:
            text = f"LOWER({quote_name(numeric)})"
            conditions.append(
                regex_template.format(text=text, pattern=_LOWER_CASE_NUMBER_PATTERN)
            )
            return query_counts(key).withColumn(
                "row_count", col("row_count").cast("long")
            )
        # Without regex support, count per distinct value in the database and validate in Spark.
        value_counts_df = query_counts(key, numeric).where(casts.is_number(numeric))
        return value_counts_df.groupBy(key).agg(F.sum("row_count").alias("row_count"))
