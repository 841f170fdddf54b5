"""Column profiling and cast audits for the raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from marketlake import schemas
from marketlake.operators.frames import all_not_null, summary_rows, union_all
from marketlake.operators.profiling import estimate_cardinalities, profile_text_columns
from marketlake.plans.silver import views
from marketlake.sources import Source, SourceLike, open_source

# Numeric and timestamp columns that sales and replenishment depend on.
AUDITED_COLUMNS = {
    "raw_items": (views.PRICE, views.FREIGHT, views.SHIP_BY),
    "raw_payments": (views.AMOUNT,),
    "raw_products": (views.WEIGHT,),
    "raw_orders": (views.PURCHASE_AT,),
}


def cast_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count missing, malformed and valid values in each audited column, in one scan per table.

    Nulls count as missing. Unparseable strings, including empty strings, count as malformed.
    """
    tables = open_source(spark, source)

    def build_aggregates(
        table: str, column: views.TypedColumn
    ) -> dict[str, Column | str]:
        return {
            "table_name": table,
            "column_name": column.raw,
            "row_count": count("*"),
            "missing": count_if(col(column.raw).isNull()),
            "malformed": count_if(expr(column.unreadable)),
        }

    counts = union_all(
        summary_rows(
            tables.table(table), (build_aggregates(table, column) for column in columns)
        )
        for table, columns in AUDITED_COLUMNS.items()
    )
    return counts.withColumn("valid", expr("row_count - missing - malformed"))


def unreadable_value_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count occurrences of each raw value in an audited column that would fail a strict cast."""
    tables = open_source(spark, source)

    def build_struct(table: str, column: views.TypedColumn) -> Column:
        return struct(
            lit(table).alias("table_name"),
            lit(column.raw).alias("column_name"),
            when(expr(column.unreadable), col(column.raw)).alias("raw_value"),
        )

    unpivoted = union_all(
        tables.table(table).select(
            inline(array(*(build_struct(table, column) for column in columns)))
        )
        for table, columns in AUDITED_COLUMNS.items()
    )
    unparseable = unpivoted.where(all_not_null("raw_value"))
    return unparseable.groupBy(*unpivoted.columns).agg(count("*").alias("occurrences"))


def _read_raw_tables(source: Source) -> dict[str, DataFrame]:
    return {name: source.table(name) for name in schemas.RAW_TABLES}


def column_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile every raw column: null, blank and distinct counts, maximum length and mode."""
    return profile_text_columns(_read_raw_tables(open_source(spark, source)))


def approx_column_cardinality(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the cardinality of every raw column. Cheap enough to run daily."""
    return estimate_cardinalities(_read_raw_tables(open_source(spark, source)))
