"""A bag-of-words naive Bayes document classifier, and semantic drift detection built on it."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode_outer,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sqrt,
    try_divide,
)

from corpuslake.functions import char_length, words, zero_if_null
from corpuslake.operators.ordering import compute_running_totals
from corpuslake.sources.scratch import materialize, materialize_with_totals

# Feature hashing bounds the model size regardless of the vocabulary size.
NUM_HASH_BUCKETS = 2**18
# Weights are integer multiples of this unit, so sums do not depend on the summation order.
_WEIGHT_UNIT = 1e-6
# A word is common if it appears in at least this fraction of the training documents.
_COMMON_SHARE = 0.01


@dataclass(frozen=True)
class WordModel:
    """Per-bucket word weights and a prior, expressed as log-odds of the positive class.

    ``weights`` also flags the buckets of common words.
    """

    weights: DataFrame
    prior: float

    @classmethod
    def fit(
        cls, silver: DataFrame, label: Column, smoothing: float = 10.0
    ) -> "WordModel":
        """Fit the model from per-class document frequencies, computed in a single pass.

        ``smoothing`` is the number of occurrences needed for a word's observed counts to
        outweigh the neutral prior.
        """
        tokens_df = silver.select(
            label.alias("positive"),
            posexplode_outer(_distinct_words()).alias("position", "word"),
        )
        is_positive = col("positive")
        is_first_token = zero_if_null("position") == 0
        conditions = {
            "positive": is_positive,
            "negative": ~is_positive,
            "positive_documents": is_positive & is_first_token,
            "negative_documents": ~is_positive & is_first_token,
        }
        count_exprs = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        counts_df, totals = materialize_with_totals(
            tokens_df.groupBy(_word_hash_bucket()).agg(*count_exprs),
            **{name: zero_if_null(F.sum(name)) for name in conditions},
        )

        def log_frequency(class_name: str) -> Column:
            scale = (totals["positive"] + totals["negative"]) / totals[class_name]
            return log(col(class_name) * scale + smoothing)

        has_both_classes = totals["positive"] > 0 and totals["negative"] > 0
        weight = (
            log_frequency("positive") - log_frequency("negative")
            if has_both_classes
            else lit(0)
        )
        positives = totals["positive_documents"]
        negatives = totals["negative_documents"]
        doc_frequency = col("positive") + col("negative")
        weights_df = counts_df.select(
            "bucket",
            (weight / _WEIGHT_UNIT).cast("bigint").alias("weight"),
            (doc_frequency >= _COMMON_SHARE * (positives + negatives)).alias("common"),
        )
        return cls(weights_df, math.log((positives + 1) / (negatives + 1)))

    def score(self, silver: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols``, positive-class ``probability`` and ``common_share`` per document.

        Words are joined to the broadcast weights and partially aggregated within the same task,
        so only one narrow row per document is shuffled. The sum is divided by the square root
        of the word count, as words are not independent and long texts would saturate.

        Document ids are assigned by row position, so a retried task must see the same row
        order. Scans and checkpoints guarantee this; checkpoint a shuffled DataFrame first.
        """
        word_log_odds = zero_if_null(F.sum("weight")) * _WEIGHT_UNIT / sqrt(count("*"))
        return (
            silver.select(
                *keep_cols,
                "cleaned_text",
                monotonically_increasing_id().alias("_document"),
            )
            .select(
                "_document", *keep_cols, explode_outer(_distinct_words()).alias("word")
            )
            .select("_document", *keep_cols, "word", _word_hash_bucket())
            .join(broadcast(self.weights), "bucket", "left")
            .groupBy("_document", *keep_cols)
            .agg(
                (1 / (1 + exp(-self.prior - word_log_odds))).alias("probability"),
                try_divide(count_if("common"), count("word")).alias("common_share"),
            )
            .drop("_document")
        )


def compute_novelty_scores(
    history: DataFrame, delivery: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Train a classifier to separate a delivery from history, and score the held-out documents.

    One of ``num_folds`` folds is held out, assigned by text length so duplicates cannot leak across
    the split. ``is_incoming`` is the label and ``incoming_probability`` is the prediction.
    """
    labelled_df = (
        history.select("id", "cleaned_text", lit(False).alias("is_incoming"))
        .unionByName(
            delivery.select("id", "cleaned_text", lit(True).alias("is_incoming"))
        )
        .withColumn("char_length", char_length("cleaned_text"))
    )
    held_out = is_held_out(num_folds)
    model = WordModel.fit(labelled_df.filter(~held_out), col("is_incoming"))
    keep_cols = ("is_incoming", "id", "char_length")
    scores_df = model.score(labelled_df.filter(held_out), *keep_cols)
    return materialize(
        scores_df.select(*keep_cols, col("probability").alias("incoming_probability"))
    )


def semantic_drift(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return one row with the holdout AUC and class sizes of a history-vs-delivery classifier."""
    scores_df = compute_novelty_scores(history, delivery)
    return compute_roc_auc(
        scores_df, "is_incoming", "incoming_probability"
    ).withColumnsRenamed(
        {"negatives": "baseline_documents", "positives": "current_documents"}
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout set. Identical texts always share a fold."""
    return char_length("cleaned_text") % num_folds == 0


def compute_roc_auc(scores_df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the exact area under the ROC curve and the size of each class.

    ``auc`` is the fraction of positive-negative pairs where the positive row scores higher, with
    ties counting half. It is computed from ranks, not pairs. 0.5 means no class separation.
    """
    counts_df = scores_df.groupBy(score_col).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    ranked_df, _ = compute_running_totals(
        counts_df, [col(score_col)], negatives_so_far=col("negatives")
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_so_far") - col("negatives") / 2)
    )
    positives = zero_if_null(F.sum("positives"))
    negatives = zero_if_null(F.sum("negatives"))
    return ranked_df.agg(
        negatives.alias("negatives"),
        positives.alias("positives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def _distinct_words() -> Column:
    return array_distinct(words("cleaned_text"))


def _word_hash_bucket() -> Column:
    return pmod(F.hash("word"), NUM_HASH_BUCKETS).alias("bucket")
