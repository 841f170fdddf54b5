"""Common interface that jobs use to read their input tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from marketlake import schemas
from marketlake.functions import casts
from marketlake.sources.sql_text import build_schema_projection


class Source(ABC):
    """Base class for sources. Tables in ``schemas.TABLES`` are read with their declared schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def stored_relation(self, name: str) -> str:
        """Return a SQL relation for any table or view, with the source's native schema."""

    def relation(self, name: str) -> str:
        """Return a SQL relation with the declared schema for use in views. No data is copied."""
        columns = ", ".join(build_schema_projection(schemas.TABLES[name]))
        return f"(SELECT {columns} FROM {self.stored_relation(name)}) AS {name}"

    def table(self, name: str) -> DataFrame:
        """Return the table as a lazy DataFrame."""
        return self.spark.sql(f"SELECT * FROM {self.relation(name)}")

    def own_rows(self, name: str) -> DataFrame:
        """Read any table or view with its native schema, whether or not it has a declared one."""
        return self.spark.sql(f"SELECT * FROM {self.stored_relation(name)}")

    def own_schema(self, name: str) -> StructType:
        """Return the schema of ``own_rows`` without reading any rows."""
        return self.own_rows(name).schema

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame of the table's existing and newly appended rows."""
        raise ValueError(f"{name} cannot be streamed from a {type(self).__name__}")

    def count_by(
        self, name: str, key: str, *, present: Sequence[str], numeric: str
    ) -> DataFrame:
        """Return ``row_count`` per non-null key, counting rows with a valid number in ``numeric``.

        Rows with a null in any ``present`` column are excluded. Sources with their own query
        engine push the aggregation down.
        """
        df = self.table(name)
        for column in (key, *present):
            df = df.where(col(column).isNotNull())
        valid_df = df.where(casts.is_number(numeric))
        return valid_df.groupBy(key).agg(count("*").alias("row_count"))
