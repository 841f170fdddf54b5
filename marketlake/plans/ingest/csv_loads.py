"""Load CSV exports into the Raw layer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from marketlake import schemas
from marketlake.filesystem import Location
from marketlake.operators.frames import literal_rows
from marketlake.sources import Lake
from marketlake.sources.csv_files import (
    FILE_NAME,
    assemble_records,
    read_lines,
    split_records,
)
from marketlake.sources.files import build_file_stream_reader
from marketlake.streaming.runner import run_stream
from marketlake.workspace import release_materialized, run_concurrently

log = logging.getLogger(__name__)

_HIDDEN_FILES_TABLE = "quarantine/hidden_review_exports"


def load_review_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append a folder's review exports to ``raw/review_exports``, and return that table.

    Records with the wrong number of fields go to ``quarantine/review_exports``. The folder is read
    as a stream that stops when it has caught up, so each file, identified by its path, is loaded
    exactly once, even across reruns and interruptions.

    Spark skips files whose names start with ``_`` or ``.``, which marks them as still being
    written. These files are logged and listed in ``quarantine/hidden_review_exports``, and are
    loaded once they have been renamed.
    """
    lake = Lake(spark, target)
    schema = schemas.TABLES["raw_reviews"]
    raw_table = lake.stored("raw/review_exports")
    quarantine_table = lake.stored("quarantine/review_exports")
    lines = read_lines(build_file_stream_reader(spark), folder)
    schema_templates = split_records(lines.withColumn("is_whole", lit(True)), schema)
    for table, df in zip((raw_table, quarantine_table), schema_templates):
        table.create_if_missing(df.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = assemble_records(batch)
        valid, malformed = split_records(records, schema)
        run_concurrently(
            spark,
            lambda: raw_table.append(valid, batch_id),
            lambda: quarantine_table.append(malformed, batch_id),
        )
        release_materialized(records)

    run_stream(lake, "review_exports", lines.writeStream.foreachBatch(write_batch))
    hidden_files = Location(spark, folder).filled_files("[_.]*")
    hidden_files_table = lake.stored(_HIDDEN_FILES_TABLE)
    hidden_files_df = literal_rows(spark, zip(hidden_files), f"{FILE_NAME} string")
    if hidden_files:
        log.warning(
            "%d hidden files were not loaded; see %s",
            len(hidden_files),
            hidden_files_table.location,
        )
        hidden_files_table.replace(hidden_files_df)
    else:
        hidden_files_table.clear(hidden_files_df.schema)
    return raw_table.read()


def load_category_seed(
    spark: SparkSession, file: str, target: str | None = None
) -> DataFrame:
    """Overwrite ``raw/category_names`` with the translations in a CSV file, and return that table.

    Empty fields load as empty strings, so the lookup table has no nulls. A malformed record fails
    the job and leaves the previous version in place.
    """
    lines = read_lines(spark.read, file)
    if not lines.inputFiles():
        raise FileNotFoundError(f"{file} is hidden or holds no file to load")
    valid, malformed = split_records(
        assemble_records(lines), schemas.TABLES["category_names"]
    )
    if example := malformed.first():
        raise ValueError(f"{file} has a malformed record: {example.malformed_record!r}")
    return (
        Lake(spark, target)
        .raw("category_names")
        .replace(valid.drop(FILE_NAME).fillna(""))
    )


def compute_category_coverage(
    category_names: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Add ``product_rows``, the number of matching product rows, to each category translation."""
    counts = raw_products.groupBy("product_category_name").agg(
        count("*").alias("product_rows")
    )
    return category_names.join(counts, "product_category_name", "left").fillna(
        {"product_rows": 0}
    )
