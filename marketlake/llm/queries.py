"""Queries that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from marketlake.llm.decontamination import leaks_per_document
from marketlake.llm.line_templates import strip_recurring_lines
from marketlake.llm.neighbours import nearest_neighbours
from marketlake.llm.packing import pack_documents
from marketlake.llm.passages import remove_repeated_passages
from marketlake.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    train_personal_data_model,
)
from marketlake.llm.personal_data_examples import generate_synthetic_examples
from marketlake.llm.quality import score_quality, train_quality_model
from marketlake.llm.secret_scan import PATTERNS, find_secrets
from marketlake.llm.simhash import near_duplicate_components
from marketlake.llm.spans import count_of_kind, format_spans
from marketlake.llm.toxicity import SeverityModel, rate_toxicity, train_severity_model

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
HIGHEST_GRADE = 9


def read_table(
    spark: SparkSession, data_dir: str | os.PathLike, name: str
) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(data_dir)}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score`` and ``predicted`` label.

    A third of the documents are ``held_out``: they are excluded from training so they can be used
    to evaluate accuracy.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    scored = score_quality(
        documents, train_quality_model(documents, labels.where(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each ``vec_id`` divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(col("vec_id") % 50 == 0), embeddings, k=5
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag and its ``leaks`` of benchmark text."""
    documents = read_table(spark, data_dir, "documents")
    leaks = leaks_per_document(documents, read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", (size("leaks") > 0).alias("contaminated"), "leaks")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``text`` without boilerplate lines, and the number removed."""
    stripped = strip_recurring_lines(read_table(spark, data_dir, "documents"))
    return stripped.select("row.doc_id", "text", "removed_lines")


def _span_report(
    findings: DataFrame, base_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    """Report per-kind counts and a digest of the regex-matched ``base_spans``, plus all spans."""
    return findings.select(
        "doc_id",
        *(count_of_kind(base_spans, kind) for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, with the tagger trained on synthetic examples."""
    model = train_personal_data_model(generate_synthetic_examples(spark))
    findings = find_personal_data(read_table(spark, data_dir, "documents"), model)
    pattern_spans = F.filter("spans", lambda span: span["found_by"] == "pattern")
    return _span_report(findings, pattern_spans, PATTERN_KINDS)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document. The counts and digest cover plaintext secrets only."""
    findings = find_secrets(read_table(spark, data_dir, "documents"))
    plaintext_spans = F.filter("spans", lambda span: size(span["encodings"]) == 0)
    return _span_report(findings, plaintext_spans, tuple(PATTERNS))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum.

    The tokenizer is loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env var.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(documents, tokenizer_file, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_manifest`` for the ``documents`` table."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents from each ``text``, and list them."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        (size("passages") > 0).alias("has_repeats"),
        sort_array(array_distinct("passages.source_doc_id")).alias("source_doc_ids"),
        "passages",
        "text",
    )


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on ``labels.toxic``, inferring the number of grades from it."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("label")
    )
    toxic_labels = labels.where(col("label").between(1, HIGHEST_GRADE))
    max_grade = toxic_labels.agg(F.max("label")).first()[0] or 1
    return train_severity_model(
        read_table(spark, data_dir, "documents"), labels, max_grade + 1
    )


def toxicity_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected ``severity``, ``grade`` and ``toxic`` flag."""
    return rate_toxicity(
        read_table(spark, data_dir, "documents"), severity_model(spark, data_dir)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex ``fingerprint`` and the minimum id in its near-duplicate group."""
    components = near_duplicate_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
