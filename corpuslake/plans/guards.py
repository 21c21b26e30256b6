"""Data quality checks that block publication of drifted or poisoned data."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslake.operators.baselines import compare_to_thresholds, learn_thresholds
from corpuslake.operators.drift import (
    DEFAULT_DRIFT_THRESHOLDS,
    Floor,
    check_drift,
    compute_corpus_profile,
    build_drift_report,
    enforce,
)
from corpuslake.operators.poisoning import (
    DEFAULT_SCREENING_CONFIG,
    History,
    ScreeningConfig,
    ScreeningBaseline,
    raise_if_poisoned,
    fit_screening_baseline,
    build_poisoning_report,
)
from corpuslake.operators.profile import (
    TOTAL_COLUMNS,
    drift_metrics_from_totals,
    profile_from_totals,
    aggregate_totals,
)
from corpuslake.operators.word_model import WordModel
from corpuslake.plans.gold import publish
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.refine import DEFAULT_REFINE_OPTIONS, RefineOptions
from corpuslake.sources import Table, read_table, write_table
from corpuslake.sources.filesystem import ManagedFolder, join, escape_glob
from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.scratch import materialize_with_totals

log = logging.getLogger(__name__)

LEARNED_THRESHOLDS = "learned_floors"
POISONING_REPORT = "poisoning_report"

_SCREENING_BASELINE = "trusted_history"


def drift_gate(
    lake: Lakehouse, thresholds: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS
) -> DataFrame:
    """Check the stored silver table for drift, and return the report if it passes.

    A threshold breach raises ``DriftError``. An unreadable table raises a different exception,
    so callers can retry read failures and alert on drift.
    """
    return _log_and_enforce(check_drift(lake.silver.read(), thresholds))


def measure_corpus(silver: DataFrame) -> tuple[DataFrame, dict]:
    """Compute the domain profile and corpus-wide totals in a single pass over the texts."""
    sum_exprs = {name: F.sum(name) for name in TOTAL_COLUMNS}
    domain_totals_df, corpus_totals = materialize_with_totals(
        aggregate_totals(silver, "domain"), **sum_exprs
    )
    return profile_from_totals(domain_totals_df), corpus_totals


def enforce_drift_thresholds(
    spark: SparkSession, corpus_totals: dict, thresholds: Sequence[Floor]
) -> None:
    """Raise ``DriftError`` if the totals from :func:`measure_corpus` fail a threshold."""
    schema = ", ".join(f"{name} double" for name in TOTAL_COLUMNS)
    totals_df = create_literal_df(
        spark, [[float(corpus_totals[name] or 0) for name in TOTAL_COLUMNS]], schema
    )
    _log_and_enforce(
        build_drift_report(
            totals_df.select("documents", *drift_metrics_from_totals()), thresholds
        )
    )


def publish_if_healthy(
    silver: DataFrame,
    target: Table,
    thresholds: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS,
) -> int:
    """Publish a batch's profile, or raise ``DriftError`` and leave the target untouched."""
    profile_df, corpus_totals = measure_corpus(silver)
    enforce_drift_thresholds(silver.sparkSession, corpus_totals, thresholds)
    return publish(profile_df, target)


def load_or_fit_baseline(
    lake: Lakehouse,
    relearn: bool = False,
    config: ScreeningConfig = DEFAULT_SCREENING_CONFIG,
) -> ScreeningBaseline:
    """Load the screening baseline, fitting it on silver first if missing or ``relearn`` is set."""
    baseline_table = lake.state(_SCREENING_BASELINE)
    if relearn or not baseline_table.exists():
        baseline = fit_screening_baseline(lake.silver.read(), config)
        model_path = ManagedFolder(lake.spark, baseline_table.path, "model").path
        write_table(baseline.words.weights, join(model_path, "words"))
        write_table(baseline.phrases, join(model_path, "phrases"))
        metadata = (
            asdict(config),
            baseline.documents,
            baseline.words.prior,
            baseline.usual_rates,
        )
        summary = [(model_path.rpartition("/")[2], json.dumps(metadata))]
        baseline_table.replace(
            create_literal_df(lake.spark, summary, "model string, figures string")
        )

    model_dir, metadata = baseline_table.read().first()
    stored_config, document_count, prior, rates = json.loads(metadata)
    weights_df, phrases_df = (
        read_table(lake.spark, escape_glob(join(baseline_table.path, model_dir, name)))
        for name in ("words", "phrases")
    )
    word_model = WordModel(weights_df, prior)
    return ScreeningBaseline(
        ScreeningConfig(**stored_config), document_count, word_model, phrases_df, rates
    )


def screen_delivery(
    lake: Lakehouse,
    history: History,
    delivery: DataFrame,
    config: ScreeningConfig = DEFAULT_SCREENING_CONFIG,
) -> DataFrame:
    """Store a delivery's poisoning report, and raise ``PoisoningError`` unless it is clean."""
    report_table = lake.state(POISONING_REPORT)
    report_table.replace(build_poisoning_report(history, delivery, config))
    raise_if_poisoned(report_table.read())
    return report_table.read()


def store_learned_thresholds(lake: Lakehouse, history: DataFrame) -> DataFrame:
    """Learn drift thresholds from the shards of ``history``, and store them for later runs."""
    thresholds_table = lake.state(LEARNED_THRESHOLDS)
    thresholds_table.replace(learn_thresholds(compute_corpus_profile(history, "shard")))
    return thresholds_table.read()


def judge_by_learned_floors(
    lake: Lakehouse,
    delivery: DataFrame,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
) -> DataFrame:
    """Check each raw delivery shard against thresholds from :func:`store_learned_thresholds`."""
    validated = options.judge(delivery)
    profile_df = compute_corpus_profile(
        validated.rows, "shard", counting=validated.is_accepted
    )
    return compare_to_thresholds(profile_df, lake.state(LEARNED_THRESHOLDS).read())


def _log_and_enforce(report_df: DataFrame) -> DataFrame:
    report_rows = report_df.collect()
    for row in report_rows:
        log.info(
            "%s is %s, expected at least %s",
            row["metric"],
            row["shown"],
            row["minimum"],
        )
    materialized_df = create_literal_df(
        report_df.sparkSession, report_rows, report_df.schema
    )
    enforce(materialized_df)
    return materialized_df
