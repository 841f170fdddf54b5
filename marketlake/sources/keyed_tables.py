"""Merge-on-read tables that support upserts and deletes.

Changed keys are scattered across a table, so rewriting the affected files would rewrite nearly the
whole table on every batch. Each batch is therefore stored alongside the base rows and merged at
read time. Once enough changes accumulate, they are compacted in a single rewrite.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from marketlake.operators.changes import DELETE, OP, apply_changes
from marketlake.operators.frames import union_all
from marketlake.operators.joins import skew_join
from marketlake.sources.sql_text import identifier
from marketlake.sources.tables import ROWS, Files, Table, Version
from marketlake.workspace import run_concurrently

_PENDING = "pending"
_POSITIONS = "positions"
_POSITION_COLUMN = "_position"
_CHANGE_COLUMN = "_change"


class KeyedTable(Table):
    """A table in which the latest change to a key replaces all rows with that key.

    Without ``order``, later batches take precedence. Otherwise the ``order`` columns determine
    precedence, and their values are tracked for every changed key. A late or duplicate change then
    never overrides a newer one, even if the newer change deleted the key.
    """

    # Compact only when pending changes exceed this fraction of the base table size. This keeps the
    # amortized rewrite cost proportional to the volume of changes.
    max_pending_share = 0.5

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.order = list(order)

    def read(self) -> DataFrame:
        version = self._published()
        if _PENDING not in version.parts:
            return self.scan(version.parts[ROWS])
        part_dfs = {part: self.scan(files) for part, files in version.parts.items()}
        return self.spark.sql(self._merge_query(version), **part_dfs)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. Batches must have one change per key."""
        version = self._published()
        base_df = skew_join(
            self.scan(version.parts[ROWS]), keys, self.keys, "left_semi"
        )
        if _PENDING not in version.parts:
            return base_df
        latest_df = self._history(version, keys).agg(
            max_by(_CHANGE_COLUMN, _POSITION_COLUMN).alias("now")
        )
        unchanged_df = skew_join(
            base_df, latest_df.where("now IS NOT NULL"), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(self._left_by(latest_df, "now"))

    def changes_since(self, version_number: int) -> list[tuple[DataFrame, int]] | None:
        """Return the removed rows (-1), added rows (1) and raw change records (0) since a version.

        Batches must have one change per key. Return None if the table has since been rewritten,
        because the changes can no longer be identified.
        """
        previous = self.version(version_number)
        current = self._published()
        if previous.parts.get(ROWS) != current.parts[ROWS]:
            return None
        if previous.parts.get(_PENDING) == current.parts.get(_PENDING):
            return []
        previous_folders = (
            previous.parts[_PENDING].folders if _PENDING in previous.parts else ()
        )
        changes_df = self.scan(
            current.parts[_PENDING].where(lambda folder: folder not in previous_folders)
        )
        previous_position = when(
            col(_POSITION_COLUMN)["version"] < version_number, col(_POSITION_COLUMN)
        )
        latest_df = self._history(current, changes_df).agg(
            max_by(_CHANGE_COLUMN, _POSITION_COLUMN).alias("now"),
            max_by(_CHANGE_COLUMN, previous_position).alias("before"),
            F.max(_POSITION_COLUMN)["version"].alias("arrival"),
        )
        changed_keys_df = latest_df.where(col("arrival") >= version_number)
        newly_changed_df = changed_keys_df.where(col("before").isNull())
        base_df = skew_join(
            self.scan(current.parts[ROWS]), newly_changed_df, self.keys, "left_semi"
        )
        replaced_df, added_df = (
            self._left_by(changed_keys_df, column) for column in ("before", "now")
        )
        return [(base_df, -1), (replaced_df, -1), (added_df, 1), (changes_df, 0)]

    def _history(self, version: Version, keys: DataFrame) -> GroupedData:
        """Group the change history of ``keys`` by key. Compacted changes have only a position."""
        change_struct = struct(*version.parts[ROWS].schema.names, OP).alias(
            _CHANGE_COLUMN
        )
        history_df = self.scan(version.parts[_PENDING]).select(
            *self.keys, _POSITION_COLUMN, change_struct
        )
        if position_files := version.parts.get(_POSITIONS):
            history_df = history_df.unionByName(
                self.scan(position_files), allowMissingColumns=True
            )
        return history_df.join(keys.select(*self.keys), self.keys, "left_semi").groupBy(
            *self.keys
        )

    @staticmethod
    def _left_by(df: DataFrame, change_column: str) -> DataFrame:
        return df.select(f"{change_column}.*").where(col(OP) != DELETE).drop(OP)

    def _query(self) -> str:
        version = self._published()
        if _PENDING not in version.parts:
            return self._select(version.parts[ROWS])
        subqueries = {
            part: f"({self._select(files)})" for part, files in version.parts.items()
        }
        return self._merge_query(version).format(**subqueries)

    def upsert(self, changes_df: DataFrame, auto_compact: bool = True) -> None:
        """Apply a batch of changes atomically.

        ``changes_df`` must have the table's columns, the ``order`` columns and ``op``. Rows that
        share a key and position together replace that key's existing rows.
        """
        version = self._published()
        base_files = version.parts[ROWS]
        is_empty = not any(files.folders for files in version.parts.values())
        if is_empty and not self.order:
            self.replace(
                changes_df.where(col(OP) != DELETE).select(*base_files.schema.names)
            )
            return
        batch_files = self.stage(
            changes_df.select(*base_files.schema.names, OP, self._position(version))
        )
        pending_files = self._tidied(batch_files.after(version.parts.get(_PENDING)))
        self._publish(
            version, {**version.parts, _PENDING: pending_files}, keys=self.keys
        )
        if auto_compact:
            self.compact_if_due()

    def compact_if_due(self) -> None:
        """Compact the table if pending changes exceed ``max_pending_share`` of the base size."""
        parts = self._published().parts
        if _PENDING in parts:
            if self._size(parts[_PENDING]) > self.max_pending_share * self._size(
                parts[ROWS]
            ):
                self.compact()

    def rebuild(self, snapshot_df: DataFrame, changes_df: DataFrame) -> None:
        """Apply ordered changes to a snapshot and atomically replace the table with the result."""
        version = self.version()
        positions_df = changes_df.select(*self.keys, self._position(version))
        self._rewrite(
            version,
            apply_changes(snapshot_df, changes_df, self.keys, self.order),
            positions_df,
        )

    def compact(self) -> None:
        """Merge the pending changes into the base rows without affecting query results."""
        version = self._published()
        if _PENDING in version.parts:
            self._rewrite(version, self.read(), self._positions(version))

    def _rewrite(
        self, version: Version, df: DataFrame, positions_df: DataFrame
    ) -> None:
        writes = {ROWS: lambda: self.stage(df)}
        if self.order:
            writes[_POSITIONS] = lambda: self.stage(self._newest(positions_df))
        self._publish(
            version, dict(zip(writes, run_concurrently(self.spark, *writes.values())))
        )

    def _size(self, files: Files) -> int:
        return sum((self._data / folder).size() for folder in files.folders)

    def _position(self, version: Version) -> Column:
        arrival_version = lit(version.number).cast("long").alias("version")
        return struct(*self.order, arrival_version).alias(_POSITION_COLUMN)

    def _positions(self, version: Version) -> DataFrame:
        file_sets = [
            version.parts[part]
            for part in (_PENDING, _POSITIONS)
            if part in version.parts
        ]
        return union_all(
            self.scan(files).select(*self.keys, _POSITION_COLUMN) for files in file_sets
        )

    def _newest(self, positions_df: DataFrame) -> DataFrame:
        return positions_df.groupBy(*self.keys).agg(
            F.max(_POSITION_COLUMN).alias(_POSITION_COLUMN)
        )

    def _merge_query(self, version: Version) -> str:
        """Build the query that applies pending changes to the base rows, as SQL for use in views.

        Each part appears as a ``{name}`` placeholder. The hash columns serve the same purpose as
        in ``skew_join``.
        """
        keys = ", ".join(map(identifier, self.keys))
        columns = ", ".join(map(identifier, version.parts[ROWS].schema.names))
        positions_sql = f"SELECT {keys}, {_POSITION_COLUMN} FROM {{{_PENDING}}}"
        if _POSITIONS in version.parts:
            positions_sql += f"""
                UNION ALL SELECT {keys}, {_POSITION_COLUMN} FROM {{{_POSITIONS}}}
                LEFT SEMI JOIN {{{_PENDING}}} USING ({keys})
            """
        return f"""
            WITH newest AS (
                SELECT {keys}, max({_POSITION_COLUMN}) AS {_POSITION_COLUMN}, hash({keys}) AS _hash
                FROM ({positions_sql})
                GROUP BY {keys}
            ), winners AS (
                SELECT * FROM (SELECT *, hash({keys}) AS _hash FROM {{{_PENDING}}})
                LEFT SEMI JOIN newest USING ({keys}, {_POSITION_COLUMN}, _hash)
            )
            SELECT {columns} FROM (SELECT *, hash({keys}) AS _hash FROM {{{ROWS}}})
            LEFT ANTI JOIN (SELECT {keys}, hash({keys}) AS _hash FROM winners GROUP BY {keys})
                USING ({keys}, _hash)
            UNION ALL
            SELECT {columns} FROM winners WHERE {OP} <> '{DELETE}'
        """
