"""Predefined reports over a corpus folder. Each applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfscope.llm import bpe, quality, token_files
from shelfscope.llm.additive_model import AdditiveModel
from shelfscope.llm.decontamination import find_contamination
from shelfscope.llm.licenses import scan_licenses
from shelfscope.llm.nearest import nearest_neighbours
from shelfscope.llm.repeats import remove_repeats
from shelfscope.llm.secret_scan import BASE_KINDS, scan_secrets
from shelfscope.llm.simhash import near_duplicate_groups
from shelfscope.llm.tables import read_documents, read_table
from shelfscope.llm.token_counts import count_tokens
from shelfscope.llm.tokenizer_files import tokenizer_path
from shelfscope.plans.scratch import new_scratch_path

PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
END_ID = 1


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    counts = count_tokens(
        read_documents(spark, folder), tokenizer_path(PIECE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def train_quality_model(
    spark: SparkSession, documents: DataFrame, folder: str
) -> AdditiveModel:
    """Train the quality classifier on the folder's labels, excluding the 20% holdout set."""
    labels = read_table(spark, folder, "labels")
    return quality.train(documents, labels.filter(~quality.is_held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_documents(spark, folder)
    return quality.score(
        documents, train_quality_model(spark, documents, folder)
    ).select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest other embeddings for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's license phrase matches, labels and best notice match score."""
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size("phrase_places").cast("long").alias("n_base"),
        array_min("phrase_places").alias("first_word"),
        array_max("phrase_places").alias("last_word"),
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's secrets by kind and by verdict, and list their spans."""

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_by(field: str, *values: str) -> list[Column]:
        return [size(filter_by(field, v)).cast("long").alias(f"n_{v}") for v in values]

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *count_by("kind", *BASE_KINDS),
        sha2(format_spans(filter_by("kind", *BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *count_by("verdict", "live", "weak", "example"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, folder), tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards and return each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    documents = read_table(spark, folder, "documents")
    token_files.write_token_files(
        documents, path, tokenizer_path(WORD_TOKENIZER), END_ID
    )
    stored = token_files.read_token_files(spark, path, as_bytes=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, and hash the remaining text."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching item ids."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(read_documents(spark, folder), benchmark).select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("long").alias("n_items"),
        concat_ws(",", col("item_ids").cast("array<string>")).alias("items"),
        "edits",
    )


REPORTS = (
    token_counts,
    quality_scores,
    nearest_vectors,
    license_scan,
    secret_scan,
    bpe_round_trip,
    packed_tokens,
    repeated_passages,
    simhash_groups,
    benchmark_leaks,
)
