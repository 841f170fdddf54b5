"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes its contents first, so a failed job would leave no data.
Instead, each write goes to a new folder under ``data/`` and is committed by a numbered manifest in
``_versions/`` that lists the table's folders. Readers see the previous version until the manifest
exists. A table supports one writer at a time, and published data is never deleted.

Views reference a table by its stable catalog name, which is repointed to each new version.
"""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.filesystem import Location
from marketlake.operators.frames import literal_rows
from marketlake.sources.catalog import STORAGE_SCHEMA, create_or_alter_view
from marketlake.sources.sql_text import (
    build_schema_projection,
    empty_relation,
    identifier,
    literal,
    unique_name,
)

ROWS = "rows"


@dataclass(frozen=True)
class Files:
    """Data folders that share a schema, with paths relative to the table's ``data/``."""

    schema: StructType
    folders: tuple[str, ...]

    @property
    def writes(self) -> set[str]:
        """The top-level folder of each write; a partitioned write contains several ``folders``."""
        return {folder.partition("/")[0] for folder in self.folders}

    @property
    def is_partitioned(self) -> bool:
        return any("/" in folder for folder in self.folders)

    def where(self, predicate: Callable[[str], bool]) -> "Files":
        return Files(self.schema, tuple(filter(predicate, self.folders)))

    def after(self, existing: "Files | None") -> "Files":
        """Return these folders appended to ``existing``. The schemas must match."""
        if existing is None:
            return self
        if existing.schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"cannot add {self.schema.simpleString()} to {existing.schema.simpleString()}"
            )
        return Files(self.schema, existing.folders + self.folders)


@dataclass(frozen=True)
class Version:
    """A published table snapshot. Version 0 means the table has not been written yet."""

    number: int = 0
    parts: Mapping[str, Files] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table stored at ``path``."""

    # Compact small writes once there are more than this many, so a stream can run for years.
    max_writes = 100

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._versions = self.location / "_versions"
        self._data = self.location / "data"
        self._name = unique_name(
            "_".join(str(self.location).split("/")[-2:]), str(self.location)
        )
        self._known_version = 0

    def _version_file(self, number: int) -> Location:
        return self._versions / f"{number:012d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, as streams create too many to list."""
        number, step = self._known_version, 1
        while self._version_file(number + step).exists():
            number, step = number + step, step * 2
        while step := step // 2:
            if self._version_file(number + step).exists():
                number += step
        self._known_version = number
        return number

    def version(self, number: int | None = None) -> Version:
        """Load the given version, defaulting to the latest."""
        number = self._latest_number() if number is None else number
        if not number:
            return Version()
        manifest = json.loads(self._version_file(number).read_text())
        parts = {
            part: Files(StructType.fromJson(files["schema"]), tuple(files["folders"]))
            for part, files in manifest["parts"].items()
        }
        return Version(number, parts, manifest["properties"])

    def exists(self) -> bool:
        return self._latest_number() > 0

    def _published(self) -> Version:
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been published at {self.location}")
        return version

    def _whole_rows(self) -> Files:
        parts = self._published().parts
        if set(parts) != {ROWS}:
            raise ValueError(
                f"{self.location} takes upserts, so it must be read as a KeyedTable"
            )
        return parts[ROWS]

    def _publish(
        self, previous: Version, parts: Mapping[str, Files], **properties: Any
    ) -> None:
        part_metadata = {
            part: {"schema": files.schema.jsonValue(), "folders": files.folders}
            for part, files in parts.items()
        }
        manifest = {
            "parts": part_metadata,
            "properties": {**previous.properties, **properties},
        }
        self._version_file(previous.number + 1).create_text(json.dumps(manifest))
        self._follow_with_name()

    def _follow_with_name(self) -> None:
        if self.spark.catalog.tableExists(identifier(STORAGE_SCHEMA, self._name)):
            self.relation()

    def stage(self, rows: DataFrame, partition_by: str | None = None) -> Files:
        """Write rows to a new folder that is not visible to readers until published."""
        # Use Hive-style partition naming so partitions from multiple writes can be read together.
        folder = f"write={uuid.uuid4()}"
        rows.write.parquet(f"{self._data}/{folder}", partitionBy=partition_by)
        if partition_by is None:
            return Files(rows.schema, (folder,))
        partitions = (self._data / folder).folders(f"{partition_by}=*")
        return Files(
            rows.schema, tuple(f"{folder}/{partition}" for partition in partitions)
        )

    def scan(self, files: Files) -> DataFrame:
        """Read staged or published folders."""
        if not files.folders:
            return literal_rows(self.spark, [], files.schema)
        options = {"basePath": str(self._data)} if files.is_partitioned else {}
        paths = [f"{self._data}/{folder}" for folder in files.folders]
        df = self.spark.read.load(paths, "parquet", files.schema, **options)
        return (
            df.select(*map(identifier, files.schema.names))
            if files.is_partitioned
            else df
        )

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        return self.scan(self._whole_rows())

    def relation(self) -> str:
        """Register a catalog view that tracks the latest version and return its qualified name."""
        create_or_alter_view(self.spark, STORAGE_SCHEMA, self._name, self._query())
        return identifier(STORAGE_SCHEMA, self._name)

    def name_as(self, schema: str, name: str) -> None:
        """Expose the table as the view ``schema.name``, which tracks the latest version."""
        create_or_alter_view(
            self.spark, schema, name, f"SELECT * FROM {self.relation()}"
        )

    def _query(self) -> str:
        return self._select(self._whole_rows())

    def _select(self, files: Files) -> str:
        source = identifier("parquet", f"{self._data}/{{{','.join(files.folders)}}}")
        if files.is_partitioned:
            source += f" WITH ('basePath' = {literal(str(self._data))})"
        columns = ", ".join(build_schema_projection(files.schema))
        return f"SELECT {columns} FROM {source if files.folders else empty_relation(files.schema)}"

    def publish(self, staged: Files, **properties: Any) -> None:
        """Commit staged files as a new version that replaces the table's contents."""
        self._publish(self.version(), {ROWS: staged}, **properties)

    def replace(self, rows: DataFrame, **properties: Any) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        staged = self.stage(rows)
        self.publish(staged, **properties)
        return self.scan(staged)

    def clear(self, schema: StructType) -> None:
        """Publish an empty version of the table with the given schema."""
        self.publish(Files(schema, ()))

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before its first batch."""
        if not self.exists():
            self.clear(schema)

    def append(
        self,
        rows: DataFrame | Files,
        batch_id: int,
        partition_by: str | None = None,
        **properties: Any,
    ) -> None:
        """Append a micro-batch from a DataFrame or staged files. Idempotent by ``batch_id``."""
        version = self.version()
        if batch_id <= version.properties.get("batch_id", -1):
            self._follow_with_name()
            return
        staged = rows if isinstance(rows, Files) else self.stage(rows, partition_by)
        files = self._tidied(staged.after(version.parts.get(ROWS)), partition_by)
        self._publish(version, {ROWS: files}, batch_id=batch_id, **properties)

    def _tidied(self, files: Files, partition_by: str | None = None) -> Files:
        """Compact the smaller half of the writes into one if there are more than ``max_writes``."""
        if len(files.writes) <= self.max_writes:
            return files
        writes_by_size = sorted(
            files.writes, key=lambda write: (self._data / write).size()
        )
        small_writes = tuple(writes_by_size[: len(writes_by_size) // 2 + 1])
        df = self.scan(files.where(lambda folder: folder.startswith(small_writes)))
        rebalanced = df.hint("rebalance", *filter(None, [partition_by]))
        retained_files = files.where(lambda folder: not folder.startswith(small_writes))
        return self.stage(rebalanced, partition_by).after(retained_files)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_column: str,
        should_replace: Callable[[str], bool],
    ) -> None:
        """Replace the partitions whose string value satisfies ``should_replace`` with ``rows``."""
        version = self.version()
        files = self.stage(rows, partition_column)
        if existing := version.parts.get(ROWS):
            retained = existing.where(
                lambda folder: not should_replace(folder.rpartition("=")[2])
            )
            files = files.after(retained)
        self._publish(version, {ROWS: files})

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from older versions and from failed or in-progress writes."""
        self._follow_with_name()
        referenced = {
            write for files in self.version().parts.values() for write in files.writes
        }
        return [
            f"{self._data}/{name}"
            for name in self._data.folders()
            if name not in referenced
        ]
