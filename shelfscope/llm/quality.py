"""A document quality classifier trained on labelled documents using only text features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32

from shelfscope.llm import additive_model
from shelfscope.llm.additive_model import AdditiveModel
from shelfscope.llm.batches import make_batched_udf, sanitize_text
from shelfscope.llm.quality_features import FEATURES, extract_text_features
from shelfscope.llm.rows import drawn
from shelfscope.plans.scratch import checkpoint

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.3


def is_held_out(folds: int = 5) -> Column:
    """Flag rows whose ``doc_id``, as text, has a CRC-32 divisible by ``folds``. False for nulls."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(0)


def _feature_lists(texts: pa.Array) -> pa.ListArray:
    values = extract_text_features(texts).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(FEATURES)), values
    )


def train(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit the model to ``labels``, which has ``doc_id`` and ``quality`` (1 is good, 0 is bad).

    Training runs on the driver with a bounded sample: the ``max_training_rows`` labelled ids with
    the smallest hashes. Only these are broadcast, and one feature row is collected per id.

    Labels with a null id, no matching document or a value other than 0 or 1 are ignored, as are ids
    with conflicting labels. Documents are deduplicated by id. If there are no valid labels, every
    text scores 0.5.
    """
    label = col("quality").cast("double")
    valid_labels = checkpoint(
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sample = drawn(valid_labels, "doc_id", max_training_rows)
    features_udf = make_batched_udf(
        documents.sparkSession, _feature_lists, "array<double>"
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "label", features_udf(sanitize_text()).alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return additive_model.fit(features, examples["label"].to_numpy())


def _score(documents: DataFrame, model: AdditiveModel) -> Column:
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return make_batched_udf(documents.sparkSession, predict_proba, "double")(
        sanitize_text()
    )


def score(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``(doc_id, score)`` per row, where the score is the probability of good quality.

    Null text is treated as an empty string. Rows are scored independently on their full text with
    no shuffle, so null and duplicate ids are preserved and identical texts get the same score.
    Other columns are ignored, and empty input produces an empty DataFrame.
    """
    return documents.select("doc_id", _score(documents, model).alias("score"))


def filter_by_quality_score(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows with a :func:`score` of at least ``threshold``, leaving all columns unchanged."""
    return documents.filter(_score(documents, model) >= threshold)
