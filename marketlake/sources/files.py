"""Read tables stored as Parquet or ORC files."""

import contextlib
import io
import os

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from marketlake import schemas
from marketlake.filesystem import Location
from marketlake.sources.base import Source
from marketlake.sources.catalog import STORAGE_SCHEMA, ensure_schema
from marketlake.sources.sql_text import identifier, literal, unique_name

FORMATS = ("parquet", "orc")

# Process a backlog in micro-batches of this many files, so a restart repeats at most one batch.
FILES_PER_BATCH = 10_000


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of modification time."""
    # By default Spark skips files a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


class FileSource(Source):
    """A source backed by a folder with one file or subfolder per table, named ``<table>.<format>``.

    Streaming reads pick up new files in a table's folder, up to ``files_per_batch`` at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        file_format: str = "parquet",
        files_per_batch: int = FILES_PER_BATCH,
    ):
        if file_format not in FORMATS:
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {file_format!r}"
            )
        super().__init__(spark)
        self._folder = str(Location(spark, os.fspath(folder)))
        self._format = file_format
        self._files_per_batch = files_per_batch

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.{self._format}"

    def stored_relation(self, name: str) -> str:
        return identifier(self._format, self._path(name))

    def relation(self, name: str) -> str:
        """Return a SQL relation with the declared schema, even for empty folders or missing columns.

        A view cannot pass a schema to the reader, but Spark infers one from a Parquet summary file
        among the input paths and re-lists the files on each query. If a summary file cannot be
        written to the same file system, fall back to an external table. Spark caches a table's
        file listing, so the table is refreshed here; ``build_session`` disables that cache.
        """
        schema = schemas.TABLES[name]
        location = Location(self.spark, self._path(name))
        if not location.exists():
            raise FileNotFoundError(f"there is no {location}")
        ensure_schema(self.spark, STORAGE_SCHEMA)
        storage_uri = self.spark.catalog.getDatabase(STORAGE_SCHEMA).locationUri
        schema_folder = Location(self.spark, storage_uri) / unique_name(
            name, schema.json()
        )
        if self._format == "parquet" and (
            path_glob := location.pattern_with(schema_folder)
        ):
            if not (summary_file := schema_folder / "_common_metadata").exists():
                pq.write_metadata(to_arrow_schema(schema), buffer := io.BytesIO())
                with contextlib.suppress(FileExistsError):
                    summary_file.create(buffer.getvalue())
            return f"{identifier(self._format, path_glob)} AS {name}"
        table = identifier(
            STORAGE_SCHEMA, unique_name(name, f"{location} {schema.json()}")
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) "
            f"USING {self._format} LOCATION {literal(str(location))}"
        )
        self.spark.catalog.refreshTable(table)
        return f"{table} AS {name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.load(
            self._path(name), self._format, schemas.TABLES[name]
        )

    def stream(self, name: str) -> DataFrame:
        if not Location(self.spark, self._path(name)).exists():
            raise FileNotFoundError(f"there is no {self._path(name)} to follow")
        reader = build_file_stream_reader(self.spark, self._files_per_batch)
        # A plain path must be a folder, but a single-alternative glob can also match a file.
        path_glob = f"{self._folder}/{{{name}.{self._format}}}"
        return reader.load(path_glob, self._format, schemas.TABLES[name])


SourceLike = Source | str | os.PathLike
"""A source, or the path of a folder of Parquet tables."""


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Return a ``Source`` unchanged, or wrap a folder path in a Parquet ``FileSource``."""
    return source if isinstance(source, Source) else FileSource(spark, source)
