"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the source table directory.
Every stage except the last preserves the schema of the ``documents`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marketlake.llm.decontamination import drop_contaminated
from marketlake.llm.line_templates import drop_recurring_lines
from marketlake.llm.queries import packing_manifest, read_table, severity_model
from marketlake.llm.simhash import drop_near_duplicates
from marketlake.llm.steps import finish_step
from marketlake.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a severity model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents left empty and recompute ``n_chars`` if present."""
    deduped_df = drop_recurring_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near duplicates, keeping the lowest document ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences and return one row per document segment."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = finish_step(stage(spark, docs, sf_dir), docs)
    return final_stage(spark, docs, sf_dir)
