"""Document quality scoring with an additive model over surface text features."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, min_by, xxhash64

from corpuslake.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from corpuslake.llm.identity import document_keys
from corpuslake.llm.tasks import (
    Columns,
    apply_text_udf,
    unique_column_name,
    with_text_columns,
)
from corpuslake.llm.text_stats import SYMBOLS, TextStats
from corpuslake.llm.texts import Texts, between
from corpuslake.operators.lookups import broadcast_if_small
from corpuslake.operators.ordering import limit_ordered_rows
from corpuslake.sources.scratch import materialize

# Feature names in model index order. All but the first are normalized by word count.
FEATURES = (
    "words",
    "word_chars",
    "short_words",
    "distinct_words",
    "doubled_words",
    "repeated_words",
    "capitals",
    "digits",
    "symbols",
    "stops_and_commas",
    "exclamations",
    "lines",
    "duplicate_lines",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model to ``labels(doc_id, quality)`` using at most ``max_examples`` documents.

    Documents are sampled by id hash, and only their features are collected to the driver. Null and
    unmatched labels are ignored. Multiple labels for an id are averaged; if an id has multiple
    texts, the first is used. With no training examples, every score is 0.5.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    valid_labels = labels.select(
        doc_id, col("quality").cast("double").alias("label")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    matched_labels = (
        docs.select(doc_id).join(broadcast_if_small(mean_labels), "doc_id").distinct()
    )
    candidates = materialize(matched_labels.withColumn("draw", xxhash64("doc_id")))
    sample = limit_ordered_rows(candidates, max_examples, ["draw"]).drop("draw")

    texts = docs.select(doc_id, "text").join(broadcast(sample), "doc_id")
    featurized = with_text_columns(texts, _featurize_texts, "features array<double>")
    first_features = min_by("features", document_keys()["variant"]).alias("features")
    examples = (
        featurized.groupBy("doc_id", "label")
        .agg(first_features)
        .toArrow()
        .sort_by("doc_id")
    )
    values = examples["features"].combine_chunks().flatten().to_numpy()
    features = values.reshape(-1, len(FEATURES))
    return fit_additive_model(features, examples["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is of good quality.

    The score depends only on the full text, so ids and duplicate rows do not affect it. A null
    or empty text is scored with all features set to 0. Extra columns and empty tables follow the
    conventions of this package.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_quality` score is at least ``min_score``."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, _score_column(docs, model))
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return a matrix with one row of :data:`FEATURES` per text."""
    stats = TextStats(texts)
    words = stats.words
    counts = {
        "word_chars": stats.word_chars(),
        "short_words": stats.count_words(words.ends - words.starts <= 3),
        "distinct_words": stats.distinct_words(),
        "doubled_words": stats.doubled_words(),
        "repeated_words": stats.repeated_words(),
        "capitals": stats.count_bytes(between(texts.data, "A", "Z")),
        "digits": stats.count_bytes(between(texts.data, "0", "9")),
        "symbols": stats.characters(SYMBOLS),
        "stops_and_commas": stats.characters(b".,"),
        "exclamations": stats.characters(b"!?"),
        "lines": stats.lines.counts,
        "duplicate_lines": stats.duplicate_lines(),
    }
    ratios = [counts[name] / np.maximum(words.counts, 1) for name in FEATURES[1:]]
    return np.column_stack([words.counts, *ratios])


def _score_column(docs: DataFrame, model: AdditiveModel) -> Column:
    return apply_text_udf(
        docs.sparkSession, partial(_score_texts, model=model), "score double"
    )["score"]


def _score_texts(texts: Texts, model: AdditiveModel) -> Columns:
    return {"score": model.probabilities(extract_text_features(texts))}


def _featurize_texts(texts: Texts) -> Columns:
    values = pa.array(extract_text_features(texts).ravel())
    return {"features": pa.FixedSizeListArray.from_arrays(values, len(FEATURES))}
