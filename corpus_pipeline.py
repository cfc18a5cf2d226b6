"""Preprocessing pipeline that turns raw documents into token IDs for model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder that also holds
the labels and the benchmark. All stages except the last preserve the input columns.

Every stage treats null text as an empty string, passes other nulls and extra columns through, and
returns empty output for empty input. Rows are evaluated by text, so null and duplicate IDs are
safe; the second stage removes duplicate rows. See each operator's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shelfscope.llm import bpe, decontamination, quality, secret_scan, simhash
from shelfscope.llm.queries import WORD_TOKENIZER, train_quality_model
from shelfscope.llm.tables import read_table
from shelfscope.llm.tokenizer_files import tokenizer_path
from shelfscope.plans.layout import ensure_min_partitions
from shelfscope.plans.scratch import spool

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Partition the documents across all cores and set a small Arrow batch size if none is
    configured, because Arrow batches use off-heap memory in both the JVM and Python."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "7m")
    return ensure_min_partitions(docs, "doc_id")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs = _prepare_documents(spark, docs)
    return quality.filter_by_quality_score(
        docs, train_quality_model(spark, docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping each cluster's smallest ID."""
    return simhash.drop_near_duplicates(
        _prepare_documents(spark, docs), shingle_words=3, max_distance=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(_prepare_documents(spark, docs), benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, leaving widely copied example values unchanged."""
    return secret_scan.redact_secrets(_prepare_documents(spark, docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode and decode each document, returning ``(doc_id, n_tokens, ids, decoded)``."""
    encoded = bpe.round_trip(
        _prepare_documents(spark, docs), tokenizer_path(WORD_TOKENIZER)
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs
