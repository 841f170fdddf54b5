"""A source for tables stored in different locations, such as those of the three domains."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.sources.base import Source


class MixedSource(Source):
    """Routes each table to its source in ``by_table``, falling back to ``others``."""

    def __init__(
        self,
        spark: SparkSession,
        by_table: Mapping[str, Source],
        others: Source | None = None,
    ):
        super().__init__(spark)
        self._by_table = dict(by_table)
        self._others = others

    def _owner(self, name: str) -> Source:
        source = self._by_table.get(name, self._others)
        if source is None:
            raise LookupError(f"no source is configured for {name}")
        return source

    def stored_relation(self, name: str) -> str:
        return self._owner(name).stored_relation(name)

    def relation(self, name: str) -> str:
        return self._owner(name).relation(name)

    def own_schema(self, name: str) -> StructType:
        return self._owner(name).own_schema(name)

    def table(self, name: str) -> DataFrame:
        return self._owner(name).table(name)

    def stream(self, name: str) -> DataFrame:
        return self._owner(name).stream(name)

    def count_by(
        self, name: str, key: str, *, present: Sequence[str], numeric: str
    ) -> DataFrame:
        return self._owner(name).count_by(name, key, present=present, numeric=numeric)
