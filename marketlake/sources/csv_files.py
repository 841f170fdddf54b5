"""Read CSV exports with a header row using a declared schema, preserving their text exactly.

Spark's CSV reader rewrites or drops carriage returns, fails on very wide records and cannot split
files with multiline fields. Files are therefore read as lines, which can be split across tasks, and
the number of quotes before a line determines whether it continues a quoted field.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from marketlake.operators.frames import union_all
from marketlake.operators.groups import Groups
from marketlake.operators.joins import skew_join
from marketlake.operators.running import running_sum, with_running_aggregates
from marketlake.workspace import release_materialized, materialize

FILE_NAME = "file_name"
MALFORMED_RECORD = "malformed_record"

# A quote between two ordinary characters, as in 5" disk, neither opens nor closes a field.
_STRUCTURAL_QUOTE_PATTERN = r'"(?:(?<![^,"]")|(?![^,"\r]))'
_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the files at ``path`` as lines, using ``spark.read`` or ``spark.readStream``."""
    # Spark reports the name URI-encoded. Escape plus signs so they are not decoded as spaces.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return reader.text(str(path), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        file_name.alias(FILE_NAME),
        col("value").alias("text"),
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble a batch from ``read_lines`` into records: ``file_name``, ``text`` and ``is_whole``.

    Records end at LF, CRLF or EOF. The byte-order mark, header and blank lines between records are
    dropped. If a quote is never closed, each line from that point on is a malformed record.
    The result is materialized in the shared folder.
    """
    quote_count = regexp_count("text", lit(_STRUCTURAL_QUOTE_PATTERN))
    indexed_df = materialize(
        lines_df.withColumns({"row": monotonically_increasing_id(), "own": quote_count})
    )
    file_groups = Groups.measure(indexed_df, "file")
    order_by = ["split", "row"]
    is_blank = col("text").isin("", "\r")
    counts_df = with_running_aggregates(
        indexed_df,
        file_groups,
        order_by,
        quotes=running_sum("own"),
        filled=running_sum((~is_blank).cast("int")),
    )
    is_start = col("quotes") % 2 == 0
    is_end = (col("quotes") + col("own")) % 2 == 0

    fragments_df = with_running_aggregates(
        counts_df.where(~(is_start & is_end)),
        file_groups,
        order_by,
        record=running_sum(is_end.cast("int")),
    )
    record_keys = ["file", "record"]
    complete_keys_df = fragments_df.where(is_end).select(*record_keys)
    record_text = array_join(
        sort_array(collect_list(struct(*order_by, "text")))["text"], "\n"
    )
    multiline_df = (
        skew_join(fragments_df, complete_keys_df, record_keys, "left_semi")
        .groupBy(*record_keys, FILE_NAME)
        .agg(record_text.alias("text"), F.min("filled").alias("filled"))
    )
    record_sets = (
        (counts_df.where(is_start & is_end & ~is_blank), True),
        (multiline_df, True),
        (skew_join(fragments_df, complete_keys_df, record_keys, "left_anti"), False),
    )
    records_df = materialize(
        union_all(
            df.where(col("filled") > 0).select(
                FILE_NAME,
                regexp_replace("text", r"\r\z", "").alias("text"),
                lit(is_complete).alias("is_whole"),
            )
            for df, is_complete in record_sets
        )
    )
    release_materialized(indexed_df)
    return records_df


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(~field.isin("", '""'), when(is_quoted, unquoted).otherwise(field))


def split_records(
    records_df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Parse records against ``schema`` and return the valid rows and the malformed records' text.

    Both DataFrames include the file name. Empty fields, quoted or not, become null.
    """
    fields = regexp_extract_all(concat(lit(","), "text"), lit(_FIELD_PATTERN))
    parsed_df = records_df.withColumn("fields", transform(fields, _unquote))
    is_valid = col("is_whole") & (size("fields") == len(schema))
    columns = (
        get("fields", index).alias(name) for index, name in enumerate(schema.names)
    )
    malformed_df = parsed_df.where(~is_valid).select(
        FILE_NAME, col("text").alias(MALFORMED_RECORD)
    )
    return parsed_df.where(is_valid).select(FILE_NAME, *columns), malformed_df
