"""Row counts and data profiling for arbitrary tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    row_number,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    CharType,
    DataType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

from marketlake.operators.bloom import flag_candidates
from marketlake.operators.frames import (
    group_by_partition_range,
    literal_rows,
    all_not_null,
    summary_rows,
    total,
    union_all,
)
from marketlake.operators.quantiles import most_frequent
from marketlake.workspace import materialize

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14

Tables = Mapping[str, DataFrame]


def row_counts(tables: Tables, name_column: str = "table_name") -> DataFrame:
    """Return one row per table, with its name and ``row_count``."""
    return union_all(
        df.agg(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def row_counts_wide(tables: Tables) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    counts = [
        total("row_count", col("table_name") == name).alias(name) for name in tables
    ]
    return row_counts(tables).agg(*counts)


def top_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order)).alias(rank_column), "*"
    )


def type_name(data_type: DataType) -> str:
    """Return the type's name, using ``string`` for all text and ``timestamp`` for LTZ and NTZ."""
    if isinstance(data_type, StringType | VarcharType | CharType):
        return "string"
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )


def column_inventory(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type and null count, with the table's row count."""
    positions = range(1, len(df.columns) + 1)
    summaries = (
        {
            "column_name": field.name,
            "ordinal_position": lit(position),
            "data_type": type_name(field.dataType),
            "row_count": count("*"),
            "null_count": count("*") - count(f"column_{position}"),
        }
        for position, field in zip(positions, df.schema)
    )
    return summary_rows(
        df.toDF(*(f"column_{position}" for position in positions)), summaries
    )


def text_manifest(tables: Tables) -> DataFrame:
    """Compute control totals per text column, for reconciling a copy with its source."""

    def build_summary(table: str, column: str) -> dict[str, Column | str]:
        return {
            "table_name": table,
            "column_name": column,
            "row_count": count("*"),
            "null_count": count_if(col(column).isNull()),
            "empty_count": count_if(col(column) == ""),
            "total_chars": total(length(column)),
        }

    return union_all(
        summary_rows(df, (build_summary(name, column) for column in df.columns))
        for name, df in tables.items()
    )


def profile_text_columns(tables: Tables) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode per text column."""
    column_key = ["table_name", "column_name"]
    unpivoted = union_all(
        df.unpivot([], df.columns, "column_name", "value").withColumn(
            "table_name", lit(name)
        )
        for name, df in tables.items()
    )
    # Zero counts keep the columns of an empty table in the result.
    zero_counts = literal_rows(
        unpivoted.sparkSession,
        [
            (name, column, None, 0)
            for name, df in tables.items()
            for column in df.columns
        ],
        "table_name string, column_name string, value string, count bigint",
    )
    value_counts = (
        unpivoted.groupBy(*column_key, "value").count().unionByName(zero_counts)
    )
    top_count = F.max(when(all_not_null("value"), col("count")).otherwise(0))
    return value_counts.groupBy(*column_key).agg(
        total("count").alias("row_count"),
        total("count", col("value").isNull()).alias("null_count"),
        total("count", trim("value") == "").alias("blank_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
        most_frequent("value", "count").alias("top_value"),
        top_count.alias("top_count"),
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first, because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(all_not_null(column), xxhash64(column)), SKETCH_PRECISION
    )


def estimate_cardinalities(tables: Tables) -> DataFrame:
    """Return non-null and approximate distinct counts per column. Only sketches are shuffled."""

    def build_sketches(df: DataFrame) -> DataFrame:
        aggregates = (
            struct(
                count(name).alias("rows"), distinct_sketch(name).alias("sketch")
            ).alias(name)
            for name in df.columns
        )
        return group_by_partition_range(df).agg(*aggregates)

    def build_summary(table: str, column: str) -> dict[str, Column | str]:
        return {
            "table_name": table,
            "column_name": column,
            "non_null_rows": total(f"{column}.rows"),
            "distinct_estimate": hll_sketch_estimate(hll_union_agg(f"{column}.sketch")),
        }

    return union_all(
        summary_rows(
            build_sketches(df), (build_summary(name, column) for column in df.columns)
        )
        for name, df in tables.items()
    )


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting null keys, duplicate keys and duplicates with conflicting values.

    A first scan of the key columns finds hashes that occur more than once. Only rows that may have
    such a hash are shuffled in full. They are compared by value, so all counts are exact.
    """
    hashed = df.withColumn("_hash", when(all_not_null(*keys), xxhash64(*keys)))
    duplicates = materialize(
        hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    flagged = flag_candidates(hashed, duplicates, "_hash", "_may_repeat")
    is_candidate = col("_may_repeat")
    has_key = all_not_null("_may_repeat")
    # Null out non-candidate rows so they collapse into two groups: unique keys and null keys.
    masked_columns = (when(is_candidate, col(name)).alias(name) for name in df.columns)
    groups = (
        flagged.groupBy("_may_repeat", *masked_columns)
        .count()
        .groupBy("_may_repeat", *keys)
        .agg(F.sum("count").alias("_rows"), count("*").alias("_variants"))
    )
    key_count = when(is_candidate, 1).when(has_key, col("_rows"))
    rows_per_key = when(is_candidate, col("_rows")).when(has_key, 1)
    return groups.agg(
        total("_rows").alias("row_count"),
        total("_rows", ~has_key).alias("null_key_rows"),
        total(key_count).alias("distinct_keys"),
        count_if(rows_per_key > 1).alias("repeated_keys"),
        count_if(col("_variants") > 1).alias("conflicting_keys"),
        coalesce(F.max(rows_per_key), lit(0)).alias("max_rows_per_key"),
    )


def key_counts(key_tables: Tables) -> DataFrame:
    """Count occurrences of each ``key``, including null, in each named single-column table.

    One pre-aggregated shuffle replaces an anti-join per table.
    """
    tagged = union_all(
        keys.toDF("key").withColumn("table", lit(name))
        for name, keys in key_tables.items()
    )
    return tagged.groupBy("key").agg(
        *(count_if(col("table") == name).alias(name) for name in key_tables)
    )
