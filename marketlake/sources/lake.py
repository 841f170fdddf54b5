"""The data lake where jobs store their tables."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.filesystem import Location
from marketlake.sources.base import Source
from marketlake.sources.keyed_tables import KeyedTable
from marketlake.sources.tables import Table
from marketlake.workspace import create_scratch_folder


class Lake(Source):
    """Tables stored as ``<layer>/<table>`` under a root path. The Raw layer acts as a source.

    If no root is given, the lake uses a scratch folder in shared storage that is removed when the
    application exits, which is useful for trial runs.
    """

    def __init__(self, spark: SparkSession, root: str | os.PathLike | None = None):
        super().__init__(spark)
        self.root = (
            str(Location(spark, root)) if root else create_scratch_folder(spark, "lake")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def names(self) -> list[str]:
        """List the names of all stored tables."""
        root = Location(self.spark, self.root)
        names = [
            f"{layer}/{name}"
            for layer in root.folders()
            for name in (root / layer).folders()
        ]
        return [name for name in names if (root / name).folders("{data,_versions}")]

    def read(self, name: str) -> DataFrame:
        """Read the latest version of any table in the lake."""
        return self.any_table(name).read()

    def any_table(self, name: str) -> Table:
        """Return a stored table, whether or not it supports upserts."""
        return self.keyed(name, self.stored(name).version().properties.get("keys", ()))

    def stored(self, name: str) -> Table:
        """Return a table that supports overwrites and appends."""
        return Table(self.spark, self.path(name))

    def keyed(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts by key."""
        return KeyedTable(self.spark, self.path(name), keys)

    def replica(self, feed: schemas.ChangeFeed) -> KeyedTable:
        """Return the Raw replica table maintained by a change feed."""
        path = self.path(f"raw/{feed.table}")
        return KeyedTable(self.spark, path, feed.keys, schemas.CHANGE_ORDER_COLUMNS)

    def raw(self, name: str) -> Table:
        """Return the Raw copy of a source table."""
        feed = schemas.FEEDS.get(name)
        return self.replica(feed) if feed else self.stored(f"raw/{name}")

    def table(self, name: str) -> DataFrame:
        return self.raw(name).read()

    def stored_relation(self, name: str) -> str:
        return self.raw(name).relation()
