"""Helpers for building small tables and comparing results."""

import datetime as dt
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketlake import schemas
from marketlake.expected import with_typed_tables
from marketlake.filesystem import Location
from marketlake.jobs import JOBS
from marketlake.operators.groups import GROUP_LIMIT_SETTING

# Split even tiny groups into blocks, and disable coalescing so they stay in multiple partitions.
SMALL_GROUP_SETTINGS = {
    GROUP_LIMIT_SETTING: 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def utc(*fields: int) -> dt.datetime:
    return dt.datetime(*fields, tzinfo=dt.UTC)


def add_file(source_dir: Path, table: str, rows: Iterable[Sequence] | pa.Table) -> None:
    """Add one Parquet file to a table of a file source. Short rows are padded with nulls."""
    schema = schemas.TABLES[table]
    if not isinstance(rows, pa.Table):
        records = [dict(zip(schema.names, row)) for row in rows]
        rows = pa.Table.from_pylist(records, to_arrow_schema(schema))
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")


def make_source(parent: Path, **tables: Iterable[Sequence]) -> Path:
    """Create a file source with the given rows, leaving all other tables empty."""
    source_dir = parent / f"source-{uuid.uuid4().hex}"
    for table in schemas.TABLES:
        add_file(source_dir, table, tables.pop(table, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return source_dir


def run_jobs(
    spark: SparkSession, sources: Mapping[str, Path]
) -> dict[str, Future[pa.Table]]:
    """Run the named jobs on their sources concurrently, since each uses few cores.

    A job's exception is deferred until ``Future.result()``, so it fails only its own test.
    """

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, sources[name]).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(sources)}


def run_sql(source_dir: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a file source's tables."""
    with duckdb.connect() as connection:
        for table_path in Path(source_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return value.replace(tzinfo=dt.UTC)
    return value.astimezone(dt.UTC) if isinstance(value, dt.datetime) else value


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    columns = [
        map(_normalize_value, column.to_pylist())
        for column in _as_arrow(result).columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def query_reference_rows(source_dir: Path, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use the relations in ``typed_tables.sql``."""
    return collect_sorted_rows(run_sql(source_dir, with_typed_tables(query)))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, in any order."""
    actual = collect_sorted_rows(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, source_dir: Path, sql: str
) -> None:
    actual = _as_arrow(result)
    expected = run_sql(source_dir, sql)
    assert actual.column_names == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_writes() -> Iterator[list[tuple[str, int]]]:
    """Record the physical plan and row count of every Parquet write within the context."""
    original_write = DataFrameWriter.parquet
    writes = []

    def write_and_record(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        files = Path(path.removeprefix("file:")).rglob("*.parquet")
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        writes.append((plan, sum(pq.read_metadata(file).num_rows for file in files)))

    with mock.patch.object(DataFrameWriter, "parquet", write_and_record):
        yield writes


def _collect_node_metrics(df: DataFrame, node_type: str, metric: str) -> list[int]:
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    values = []
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif node_type in node.getClass().getSimpleName():
            values.append(node.metrics().apply(metric).value())
    return values


def measure_join_rows(df: DataFrame) -> list[int]:
    """Run a query and return the output row count of each join."""
    return _collect_node_metrics(df, "Join", "numOutputRows")


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows written by each shuffle."""
    return _collect_node_metrics(df, "ShuffleExchange", "shuffleRecordsWritten")


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at_publication(number: int) -> Iterator[None]:
    """Inject a crash just before the job publishes its n-th table version, and expect it to fail."""
    create_text = Location.create_text
    attempts = itertools.count(1)

    def create_text_or_crash(location: Location, text: str) -> None:
        if next(attempts) >= number:
            raise SimulatedCrash("stopped by the test")
        create_text(location, text)

    with (
        mock.patch.object(Location, "create_text", create_text_or_crash),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ),
    ):
        yield


def make_item_row(
    order_id: str | None,
    product_id: str | None,
    price: str | None = "10",
    number: str = "1",
) -> tuple:
    """Build a ``raw_items`` row."""
    return (order_id, number, product_id, "seller", price, "1", "2024-01-05 00:00:00")


def make_change_row(
    seq: int, op: str, *row: str | None, delivery: int | None = None
) -> tuple:
    """Build a change feed row, committed ``seq`` days into 2024 and received a minute later."""
    changed_at = utc(2024, 1, 1) + dt.timedelta(days=seq)
    return (
        delivery or seq,
        seq,
        op,
        changed_at,
        changed_at + dt.timedelta(minutes=1),
        *row,
    )
