"""Score and length drift monitoring using thresholds, baselines and distributions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corpuslake.errors import DriftError
from corpuslake.operators import baselines, distributions
from corpuslake.operators.drift import check_drift, compute_corpus_profile
from corpuslake.operators.profile import domain_profile
from corpuslake.plans.guards import (
    judge_by_learned_floors,
    publish_if_healthy,
    store_learned_thresholds,
)
from corpuslake.plans.quarantine import refine_with_quarantine
from corpuslake.queries import sql
from corpuslake.queries.inputs import (
    DELIVERY,
    HISTORY,
    accepted,
    read_accepted_lazily,
    load,
    report_per_batch,
    table_path,
    create_scratch_lakehouse,
)
from corpuslake.schemas import GOLD

log = logging.getLogger(__name__)

_UNPIVOT_METRICS = """
    unnest(['avg_quality', 'avg_char_length']) AS metric,
    unnest([avg_quality, avg_char_length]) AS observed"""

_DUMP_METRICS = f"""(
    SELECT dump, {sql.DRIFT_METRICS} FROM {sql.silver()} WHERE dump IS NOT NULL GROUP BY dump)"""

_LABELED_BATCHES = f"(SELECT *, batch = 'bronze_incoming' AS is_new FROM {sql.silver(sql.BOTH_BATCHES)})"


def drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical and incoming batches to silver tables and check each for drift."""

    def build_drift_report(table: str) -> DataFrame:
        silver = create_scratch_lakehouse(spark).silver
        silver.replace(accepted(spark, data_dir, table))
        return check_drift(silver.read())

    return report_per_batch(build_drift_report)


DRIFT_REPORT_SQL = f"""
SELECT batch, metric, observed, minimum, observed >= minimum AS passed,
    printf('%.2f', observed) AS shown,
    NOT passed AND (metric = 'avg_quality' OR avg_quality >= 2.5) AS stops_run
FROM (
    SELECT *, {_UNPIVOT_METRICS}, unnest([2.5, 500.0])::DOUBLE AS minimum
    FROM (
        SELECT batch, {sql.DRIFT_METRICS}
        FROM {sql.BATCH_NAMES} LEFT JOIN {sql.with_validation_columns(sql.BOTH_BATCHES)} USING (batch)
        GROUP BY batch))
"""


def drift_circuit_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish the historical, then the incoming batch; return gold with its source batch."""
    gold = create_scratch_lakehouse(spark).gold
    published_batch = None
    for batch in (HISTORY, DELIVERY):
        try:
            publish_if_healthy(accepted(spark, data_dir, batch), gold)
        except DriftError as exc:
            log.warning("%s is not published: %s", batch, exc)
        else:
            published_batch = batch
    return gold.read_or_empty(GOLD).withColumn(
        "batch", lit(published_batch).cast("string")
    )


GUARDED_GOLD_SQL = f"""
SELECT *, 'bronze_incoming' AS batch FROM {sql.gold("bronze_incoming")}
WHERE {sql.is_healthy("bronze_incoming")}
UNION ALL
SELECT *, 'bronze_docs' FROM {sql.gold()}
WHERE {sql.is_healthy()} AND NOT {sql.is_healthy("bronze_incoming")}
"""


def drift_quarantine_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine bronze, quarantine shards below a drift threshold, and return each shard's result."""
    return refine_with_quarantine(
        create_scratch_lakehouse(spark, bronze=table_path(data_dir, HISTORY))
    )


SHARD_VERDICTS_SQL = f"""
SELECT shard, {sql.DRIFT_METRICS},
    CASE WHEN avg_quality < 2.5 THEN 'quality_breach'
        WHEN avg_char_length < 500 THEN 'length_breach' ELSE 'pass' END AS verdict
FROM {sql.with_validation_columns()} GROUP BY shard
"""


def drift_moving_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crawl dump's means with the moving average of the previous three dumps."""
    return baselines.compare_to_moving_baseline(
        compute_corpus_profile(accepted(spark, data_dir), "dump")
    )


MOVING_BASELINE_SQL = f"""
SELECT dump, metric, observed,
    avg(observed) OVER (PARTITION BY metric ORDER BY dump ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
        AS baseline,
    coalesce(observed < 0.9 * baseline, false) AS breached
FROM (SELECT dump, {_UNPIVOT_METRICS} FROM {_DUMP_METRICS})
"""


def drift_language_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crawl dump's language mix and confidence with the previous three dumps."""
    return baselines.compare_to_language_baseline(
        baselines.language_totals(read_accepted_lazily(spark, data_dir))
    )


LANGUAGE_BASELINE_SQL = f"""
WITH named AS (
    SELECT dump, language, if(isnan(language_score), NULL, language_score) AS score,
        dense_rank() OVER (ORDER BY dump) AS n
    FROM {sql.silver()} WHERE dump IS NOT NULL),
shares AS (
    SELECT n, l.language, avg((d.language IS NOT DISTINCT FROM l.language)::INT) AS share
    FROM named d, (SELECT DISTINCT language FROM named) l GROUP BY ALL),
distances AS (
    SELECT n, sum(abs(share - baseline)) / 2 AS mix_distance
    FROM (
        SELECT *, avg(share) OVER (
            PARTITION BY language ORDER BY n ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS baseline
        FROM shares)
    GROUP BY n)
SELECT dump, documents, avg_language_score,
    avg(avg_language_score) OVER earlier AS baseline_language_score, confident_share,
    avg(confident_share) OVER earlier AS baseline_confident_share, mix_distance,
    coalesce(confident_share < 0.9 * baseline_confident_share - 1e-9 OR mix_distance > 0.1 + 1e-9,
        false) AS breached
FROM (
    SELECT dump, n, count(*) AS documents, avg(score) AS avg_language_score,
        count(*) FILTER (score >= 0.8) / count(*) AS confident_share
    FROM named GROUP BY dump, n)
JOIN distances USING (n)
WINDOW earlier AS (ORDER BY n ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""


def drift_trusted_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crawl dump's means with those of the last three dumps that passed."""
    return baselines.compare_to_passing_baseline(
        compute_corpus_profile(accepted(spark, data_dir), "dump")
    )


TRUSTED_BASELINE_SQL = f"""
WITH RECURSIVE dumps AS (SELECT *, row_number() OVER (ORDER BY dump) AS n FROM {_DUMP_METRICS}),
trusted(n, qualities, lengths) AS (
    SELECT 1::BIGINT, []::DOUBLE[], []::DOUBLE[]
    UNION ALL
    SELECT n + 1, if(passed, list_prepend(avg_quality, qualities)[1:3], qualities),
        if(passed, list_prepend(avg_char_length, lengths)[1:3], lengths)
    FROM (
        SELECT *, n = 1 OR (avg_quality >= 0.9 * list_median(qualities)
            AND avg_char_length >= 0.9 * list_median(lengths)) AS passed
        FROM trusted JOIN dumps USING (n)))
SELECT dump, avg_quality, avg_char_length, list_median(qualities) AS baseline_quality,
    list_median(lengths) AS baseline_length,
    n = 1 OR (avg_quality >= 0.9 * baseline_quality AND avg_char_length >= 0.9 * baseline_length)
        AS passed
FROM dumps JOIN trusted USING (n)
"""


def drift_outlier_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold domains, flagging those whose mean score is a low outlier."""
    return baselines.find_outlier_domains(
        domain_profile(read_accepted_lazily(spark, data_dir))
    )


def learn_drift_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and store thresholds from historical shards and check incoming shards against them."""
    lake = create_scratch_lakehouse(spark)
    store_learned_thresholds(lake, accepted(spark, data_dir))
    return judge_by_learned_floors(lake, load(spark, data_dir, DELIVERY))


LEARNED_FLOOR_VERDICTS_SQL = f"""
WITH history AS (
    SELECT {_UNPIVOT_METRICS} FROM (SELECT {sql.DRIFT_METRICS} FROM {sql.silver()} GROUP BY shard)),
floors AS (
    SELECT metric, max(centre) - 4.5 * median(abs(observed - centre)) AS learned_floor
    FROM (SELECT *, median(observed) OVER (PARTITION BY metric) AS centre FROM history)
    GROUP BY metric),
delivery AS (
    SELECT shard, {_UNPIVOT_METRICS}
    FROM (SELECT shard, {sql.DRIFT_METRICS} FROM {sql.with_validation_columns("bronze_incoming")} GROUP BY shard))
SELECT shard, metric, observed, learned_floor, coalesce(observed >= learned_floor, true) AS passed
FROM delivery LEFT JOIN floors USING (metric)
"""


def drift_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the score and length histograms of the incoming and historical batches."""
    return distributions.distribution_diff(
        accepted(spark, data_dir, HISTORY), accepted(spark, data_dir, DELIVERY)
    )


DISTRIBUTION_DIFF_SQL = f"""
WITH buckets AS (
    SELECT 'score' AS metric, unnest(range(6)) AS bucket
    UNION ALL SELECT 'length', unnest(range(21))),
placed AS (
    SELECT is_new, unnest(['score', 'length']) AS metric,
        unnest([int_score, least(chars // 250, 20)]) AS bucket
    FROM {_LABELED_BATCHES})
SELECT metric, bucket::INT AS bucket, baseline_rows, current_rows,
    coalesce(baseline_rows / nullif(sum(baseline_rows) OVER whole, 0), 0) AS baseline_share,
    coalesce(current_rows / nullif(sum(current_rows) OVER whole, 0), 0) AS current_share,
    current_share - baseline_share AS share_change
FROM (
    SELECT metric, bucket, count(*) FILTER (NOT is_new) AS baseline_rows,
        count(*) FILTER (is_new) AS current_rows
    FROM buckets LEFT JOIN placed USING (metric, bucket) GROUP BY metric, bucket)
WINDOW whole AS (PARTITION BY metric)
"""


def drift_distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dump's Kolmogorov-Smirnov distance from the corpus for score and length."""
    return distributions.compute_ks_distance(accepted(spark, data_dir))


DISTRIBUTION_DISTANCE_SQL = f"""
WITH observations AS (
    SELECT dump, unnest(['score', 'length']) AS metric, unnest([int_score, chars]) AS value
    FROM {sql.silver()}),
corpus AS (
    SELECT DISTINCT metric, value AS step,
        cume_dist() OVER (PARTITION BY metric ORDER BY value) AS corpus_share
    FROM observations),
gaps AS (
    SELECT dump, metric, count(*) AS n, abs(avg((value <= step)::INT) - corpus_share) AS gap
    FROM observations JOIN corpus USING (metric)
    WHERE dump IS NOT NULL GROUP BY dump, metric, step, corpus_share)
SELECT dump, max(n) AS documents, max(gap) FILTER (metric = 'score') AS score_distance,
    max(gap) FILTER (metric = 'length') AS length_distance
FROM gaps GROUP BY dump
"""


def drift_domain_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's contribution to the incoming batch's shift in mean score and length."""
    return distributions.domain_attribution(
        accepted(spark, data_dir, HISTORY), accepted(spark, data_dir, DELIVERY)
    )


DOMAIN_ATTRIBUTION_SQL = f"""
SELECT domain, count(*) FILTER (NOT is_new) AS baseline_documents,
    count(*) FILTER (is_new) AS current_documents,
    sum(weight * (int_score - mean_score)) AS quality_contribution,
    sum(weight * (chars - mean_chars)) AS length_contribution
FROM (
    SELECT *, if(is_new, 1, -1) / count(*) OVER (PARTITION BY is_new) AS weight,
        avg(int_score) FILTER (NOT is_new) OVER () AS mean_score,
        avg(chars) FILTER (NOT is_new) OVER () AS mean_chars
    FROM {_LABELED_BATCHES} QUALIFY count(DISTINCT is_new) OVER () = 2)
GROUP BY domain
"""


def drift_vocabulary_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 tokens whose relative document frequency differs most between the batches."""
    return distributions.vocabulary_shift(
        accepted(spark, data_dir, HISTORY), accepted(spark, data_dir, DELIVERY)
    )


VOCABULARY_SHIFT_SQL = f"""
WITH documents AS (
    SELECT *, count(*) FILTER (NOT is_new) OVER () AS old_size,
        count(*) FILTER (is_new) OVER () AS new_size
    FROM {_LABELED_BATCHES}),
counts AS (
    SELECT token, old_size, new_size, count(*) FILTER (NOT is_new) AS baseline_documents,
        count(*) FILTER (is_new) AS current_documents
    FROM (
        SELECT is_new, old_size, new_size,
            unnest(list_distinct(string_split(cleaned_text, ' '))) AS token
        FROM documents)
    WHERE token <> '' AND old_size > 0 AND new_size > 0 GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY
        abs(current_documents * old_size - baseline_documents * new_size) DESC, token))::INT
        AS token_rank,
    token, baseline_documents, current_documents,
    current_documents / new_size - baseline_documents / old_size AS share_change
FROM counts QUALIFY token_rank <= 100
"""
