"""Queries that detect semantic drift and data poisoning in document text."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from corpuslake.errors import BreachError
from corpuslake.operators.poisoning import find_suspect_documents
from corpuslake.operators.word_model import (
    compute_novelty_scores,
    semantic_drift,
    compute_roc_auc,
)
from corpuslake.plans.guards import (
    POISONING_REPORT,
    publish_if_healthy,
    screen_delivery,
    load_or_fit_baseline,
)
from corpuslake.queries.inputs import (
    DELIVERY,
    HISTORY,
    accepted,
    create_scratch_lakehouse,
)

log = logging.getLogger(__name__)


def learn_drift_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a delivery-versus-history classifier and return novelty scores for held-out documents.

    Also logs the classifier's ROC AUC. Values further above 0.5 indicate more drift.
    """
    scores = compute_novelty_scores(
        accepted(spark, data_dir, HISTORY), accepted(spark, data_dir, DELIVERY)
    )
    metrics = compute_roc_auc(scores, "is_incoming", "incoming_probability").first()
    log.info("held-out documents are told apart with an AUC of %s", metrics["auc"])
    batch = when(col("is_incoming"), DELIVERY).otherwise(HISTORY).alias("batch")
    return scores.select(batch, "id", "char_length", "incoming_probability")


def semantic_drift_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out AUC of :func:`learn_drift_detector` as a single semantic drift metric."""
    return semantic_drift(
        accepted(spark, data_dir, HISTORY), accepted(spark, data_dir, DELIVERY)
    )


def detect_dataset_poisoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the delivery against history, and publish its profile only if all checks pass.

    Returns the evidence and verdict per shard and overall, with a ``published`` flag.
    """
    lake = create_scratch_lakehouse(spark)
    lake.silver.replace(accepted(spark, data_dir, HISTORY))
    delivery = accepted(spark, data_dir, DELIVERY)
    published = True
    try:
        screen_delivery(lake, load_or_fit_baseline(lake), delivery)
        publish_if_healthy(delivery, lake.gold)
    except BreachError as error:
        log.warning("%s is not published: %s", DELIVERY, error)
        published = False
    return lake.state(POISONING_REPORT).read().withColumn("published", lit(published))


def poisoning_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered documents that show signs of poisoning, for review or removal."""
    history = accepted(spark, data_dir, HISTORY)
    delivery = accepted(spark, data_dir, DELIVERY)
    return find_suspect_documents(history, delivery)
