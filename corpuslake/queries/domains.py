"""Queries for the gold domain profile and other corpus composition reports."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from corpuslake.operators import profile
from corpuslake.operators.changes import get_incoming_shards, profile_changes
from corpuslake.operators.gate import gate, lazy_gate
from corpuslake.plans.gold import build_gold, merge_into_gold, publish
from corpuslake.queries import sql
from corpuslake.queries.inputs import (
    DELIVERY,
    HISTORY,
    accepted,
    read_accepted_lazily,
    load,
    create_scratch_lakehouse,
)
from corpuslake.sources import CatalogTable
from corpuslake.sources.scratch import new_scratch_path


def domain_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job and return each domain's document count, average length and quality."""
    lake = create_scratch_lakehouse(spark)
    lake.silver.replace(accepted(spark, data_dir))
    build_gold(lake)
    return lake.gold.read()


DOMAIN_PROFILE_SQL = f"SELECT * FROM {sql.gold()}"


def publish_gold_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the historical, then the incoming profile to one catalog table and read it back."""
    table = CatalogTable(
        spark, f"domain_profile_{uuid4().hex}", new_scratch_path(spark, "warehouse")
    )
    for batch in (HISTORY, DELIVERY):
        publish(profile.domain_profile(accepted(spark, data_dir, batch)), table)
    return table.read()


DELIVERY_PROFILE_SQL = f"SELECT * FROM {sql.gold('bronze_incoming')}"


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after merging the historical batch once and the incoming batch twice."""
    lake = create_scratch_lakehouse(spark)
    for batch in (HISTORY, DELIVERY, DELIVERY):
        merge_into_gold(lake, load(spark, data_dir, batch))
    return lake.gold.read()


MERGED_PROFILE_SQL = f"SELECT * FROM {sql.gold(sql.BRONZE_AFTER_DELIVERY)}"


def gold_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes the incoming batch would make to the domain profile."""
    incoming_df = load(spark, data_dir, DELIVERY)
    shards = get_incoming_shards(incoming_df)
    return profile_changes(
        accepted(spark, data_dir), gate(incoming_df).accepted, shards
    )


PROFILE_CHANGES_SQL = f"""
SELECT coalesce(b.domain, a.domain) AS domain,
    CASE WHEN b.total_documents IS NULL THEN 'added' WHEN a.total_documents IS NULL THEN 'dropped'
        ELSE 'changed' END AS change,
    b.total_documents AS documents_before, a.total_documents AS documents_after,
    b.avg_tokens_per_doc AS avg_tokens_before, a.avg_tokens_per_doc AS avg_tokens_after,
    b.avg_educational_score AS avg_score_before, a.avg_educational_score AS avg_score_after
FROM {sql.gold()} b FULL JOIN {sql.gold(sql.BRONZE_AFTER_DELIVERY)} a
    ON b.domain IS NOT DISTINCT FROM a.domain
WHERE documents_before IS DISTINCT FROM documents_after
    OR avg_tokens_before <> avg_tokens_after OR avg_score_before <> avg_score_after
"""


def document_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain, approximate token count and length of each accepted document."""
    features_df = profile.with_features(accepted(spark, data_dir))
    return features_df.select("id", "url", "domain", "approx_tokens", "char_length")


DOCUMENT_FEATURES_SQL = f"""
SELECT id, url, domain, tokens AS approx_tokens, chars AS char_length FROM {sql.silver()}
"""


def rank_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all gold domains by document count and compute their cumulative share."""
    return profile.rank_domains(
        profile.domain_profile(read_accepted_lazily(spark, data_dir))
    )


DOMAIN_RANKS_SQL = f"""
SELECT row_number() OVER ranked AS domain_rank, domain, total_documents,
    (sum(total_documents) OVER ranked)::BIGINT AS cumulative_documents,
    cumulative_documents / sum(total_documents) OVER () AS cumulative_share
FROM {sql.gold()} WINDOW ranked AS (ORDER BY total_documents DESC, domain NULLS LAST)
"""


def top_domains_per_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten domains by accepted document count in each crawl dump."""
    return profile.get_top_domains(read_accepted_lazily(spark, data_dir))


TOP_DOMAINS_SQL = f"""
SELECT * FROM (
    SELECT dump,
        (row_number() OVER (PARTITION BY dump ORDER BY count(*) DESC, domain NULLS LAST))::INT
            AS domain_rank,
        domain, count(*) AS total_documents, avg(int_score) AS avg_educational_score,
        count(*) / sum(count(*)) OVER (PARTITION BY dump) AS dump_share
    FROM {sql.silver()} GROUP BY dump, domain)
WHERE total_documents >= 2 AND domain_rank <= 10
"""


def corpus_profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver by crawl dump and language, with subtotals and a grand total."""
    return profile.compute_corpus_rollup(accepted(spark, data_dir))


CORPUS_ROLLUP_SQL = f"""
SELECT CASE grouping(dump, language) WHEN 0 THEN 'dump_language' WHEN 1 THEN 'dump'
        ELSE 'corpus' END AS level,
    dump, language, count(*) AS documents, coalesce(sum(tokens), 0)::BIGINT AS total_tokens,
    coalesce(avg(tokens), 0) AS avg_tokens_per_doc, coalesce(avg(int_score), 0) AS avg_quality,
    coalesce(avg(chars), 0) AS avg_char_length
FROM {sql.silver()} GROUP BY ROLLUP (dump, language)
"""


def domain_token_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token count percentiles for each gold domain."""
    return profile.compute_token_percentiles(accepted(spark, data_dir))


TOKEN_DISTRIBUTION_SQL = f"""
SELECT domain, n AS total_documents, list_sum(sorted)::BIGINT AS total_tokens,
    sorted[1] AS min_tokens, sorted[(50 * n + 99) // 100] AS p50_tokens,
    sorted[(90 * n + 99) // 100] AS p90_tokens, sorted[(99 * n + 99) // 100] AS p99_tokens,
    sorted[n] AS max_tokens
FROM (
    SELECT domain, count(*) AS n, list(tokens ORDER BY tokens) AS sorted
    FROM {sql.silver()} GROUP BY domain HAVING n >= 2)
"""


def domain_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each gold domain's documents by quality score."""
    return profile.build_score_matrix(read_accepted_lazily(spark, data_dir))


_SCORE_COUNTS = ", ".join(
    f"count(*) FILTER (int_score = {score}) AS score_{score}" for score in range(6)
)

SCORE_MATRIX_SQL = f"""
SELECT domain, count(*) AS total_documents, {_SCORE_COUNTS},
    first(int_score ORDER BY alike DESC, int_score) AS modal_score
FROM (SELECT *, count(*) OVER (PARTITION BY domain, int_score) AS alike FROM {sql.silver()})
GROUP BY domain HAVING total_documents >= 2
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze row counts against dead letters, silver and gold for each crawl dump."""
    return profile.reconcile_layers(lazy_gate(load(spark, data_dir, HISTORY)))


LAYER_RECONCILIATION_SQL = f"""
SELECT dump, count(*) AS bronze_rows, count(*) FILTER (ok) AS silver_rows,
    count(*) FILTER (NOT ok) AS dlq_rows, count(*) FILTER (ok AND peers >= 2) AS gold_documents,
    count(*) FILTER (ok AND peers < 2) AS lone_documents
FROM (SELECT *, count(*) FILTER (ok) OVER (PARTITION BY domain) AS peers FROM {sql.with_validation_columns()})
GROUP BY dump
"""


def learn_token_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-language linear regression of the source token count on the token estimate."""
    return profile.calibrate_token_estimate(accepted(spark, data_dir))


TOKEN_CALIBRATION_SQL = f"""
SELECT language, count(*) AS training_rows, max(b) AS slope, max(a) AS intercept,
    sqrt(avg(pow(token_count - a - b * tokens, 2))) AS rmse,
    sqrt(avg(pow(token_count - tokens, 2))) AS uncalibrated_rmse
FROM (
    SELECT *, count(DISTINCT tokens) OVER same >= 3 AS enough,
        if(enough, regr_slope(token_count, tokens) OVER same, NULL) AS b,
        if(enough, regr_intercept(token_count, tokens) OVER same, NULL) AS a
    FROM {sql.silver()} WHERE token_count IS NOT NULL WINDOW same AS (PARTITION BY language))
GROUP BY language
"""
