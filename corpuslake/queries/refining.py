"""Queries for text cleaning, the quality gate and the refine job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpuslake.functions import char_length
from corpuslake.operators.gate import (
    Rule,
    gate,
    in_range,
    lazy_gate,
    longer_than,
    normalize_text,
    not_null,
)
from corpuslake.operators.gate_reports import (
    reject_rates_by_domain,
    compute_rule_impact,
    sweep_thresholds,
)
from corpuslake.plans.refine import RefineOptions, refine
from corpuslake.queries import sql
from corpuslake.queries.inputs import (
    HISTORY,
    load,
    report_per_batch,
    table_path,
    create_scratch_lakehouse,
)


def normalized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze document's cleaned text, with its raw and cleaned lengths."""
    return normalize_text(load(spark, data_dir, HISTORY)).select(
        "id",
        "shard",
        "cleaned_text",
        char_length("text").alias("raw_length"),
        char_length("cleaned_text").alias("cleaned_length"),
    )


NORMALIZED_TEXTS_SQL = f"""
SELECT id, shard, cleaned_text, length(text) AS raw_length, chars AS cleaned_length
FROM {sql.with_validation_columns()}
"""


def gate_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each default rule's result (true, false or null) for each bronze document."""
    return lazy_gate(load(spark, data_dir, HISTORY)).verdicts(
        "id", "shard", "int_score"
    )


RULE_VERDICTS_SQL = f"""
SELECT id, shard, int_score, id IS NOT NULL AS id_present, text IS NOT NULL AS text_present,
    chars > 200 AS min_length, int_score BETWEEN 0 AND 5 AS score_range, ok AS accepted,
    concat_ws(',',
        if(id_present, NULL, 'id_present'), if(text_present, NULL, 'text_present'),
        if(min_length, NULL, 'min_length'), if(score_range, NULL, 'score_range')) AS failed_rules
FROM {sql.with_validation_columns()}
"""


def gate_counts_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gate outcomes per shard, plus the rejects left if null results were dropped."""
    counts_df = lazy_gate(load(spark, data_dir, HISTORY)).counts("shard")
    return counts_df.withColumn(
        "rejected_if_dropping", col("rejected") - col("undecided")
    )


SHARD_GATE_COUNTS_SQL = f"""
SELECT shard, count(*) AS row_count, count(*) FILTER (ok) AS accepted,
    count(*) FILTER (int_score IS NULL AND id IS NOT NULL AND chars > 200) AS undecided,
    count(*) FILTER (NOT ok) AS rejected,
    count(*) FILTER (id IS NULL OR text IS NULL OR chars <= 200 OR int_score NOT BETWEEN 0 AND 5)
        AS rejected_if_dropping
FROM {sql.with_validation_columns()} GROUP BY shard
"""


def gate_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each rule of a stricter, custom quality gate would reject."""
    rules = [
        not_null("id", "id_present"),
        not_null("url", "url_present"),
        longer_than("cleaned_text", 500, "long_text"),
        in_range("int_score", 3, 5, "high_score"),
        Rule("crawled_before_landing", col("crawled_at") <= col("landed_at")),
    ]
    return compute_rule_impact(gate(load(spark, data_dir, HISTORY), rules))


RULE_COSTS_SQL = f"""
WITH rules(rule_no, rule_name) AS (
    VALUES (1, 'id_present'), (2, 'url_present'), (3, 'long_text'), (4, 'high_score'),
        (5, 'crawled_before_landing')),
verdicts AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS rule_no
    FROM (
        SELECT [id IS NOT NULL, url IS NOT NULL, chars > 500, int_score BETWEEN 3 AND 5,
                crawled_at <= landed_at] AS holds,
            [n FOR n IN [1, 2, 3, 4, 5] IF holds[n] IS NOT TRUE] AS missed
        FROM {sql.with_validation_columns()}))
SELECT rule_no, rule_name,
    count(holds) FILTER (holds[rule_no]) AS passed,
    count(holds) FILTER (NOT holds[rule_no]) AS failed,
    count(holds) FILTER (holds[rule_no] IS NULL) AS unknown,
    count(holds) FILTER (missed = [rule_no]) AS sole_cause,
    count(holds) FILTER (coalesce(missed[1] > rule_no, true)) AS remaining
FROM rules LEFT JOIN verdicts USING (rule_no) GROUP BY rule_no, rule_name
"""


def gate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each batch would pass under different length and score thresholds."""
    return report_per_batch(
        lambda table: sweep_thresholds(normalize_text(load(spark, data_dir, table)))
    )


THRESHOLD_SWEEP_SQL = f"""
WITH settings AS (
    SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS min_score
    FROM (SELECT batch, unnest([100, 200, 500, 1000]) AS min_length FROM {sql.BATCH_NAMES}))
SELECT s.batch, min_length, min_score, count(id) AS documents,
    coalesce(sum(tokens), 0)::BIGINT AS total_tokens, coalesce(avg(int_score), 0) AS avg_quality,
    coalesce(avg(chars), 0) AS avg_char_length, {sql.MEETS_THRESHOLDS} AS meets_floors
FROM settings s LEFT JOIN {sql.with_validation_columns(sql.BOTH_BATCHES)} d
    ON d.batch = s.batch AND id IS NOT NULL AND chars > min_length
    AND int_score BETWEEN min_score AND 5
GROUP BY s.batch, min_length, min_score
"""


def reject_rate_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejection rate and causes for each domain with rejected documents."""
    return reject_rates_by_domain(lazy_gate(load(spark, data_dir, HISTORY)))


DOMAIN_REJECT_RATES_SQL = f"""
SELECT domain, count(*) AS row_count, count(*) FILTER (NOT ok) AS rejected,
    rejected / row_count AS reject_rate,
    count(*) FILTER (id IS NULL) AS null_id, count(*) FILTER (text IS NULL) AS null_text,
    count(*) FILTER (chars <= 200) AS short_text, count(*) FILTER (int_score IS NULL) AS null_score,
    count(*) FILTER (int_score < 0 OR int_score > 5) AS bad_score
FROM {sql.with_validation_columns()} GROUP BY domain HAVING rejected > 0
"""


def refine_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refine job on bronze and return the silver table."""
    lake = create_scratch_lakehouse(spark, bronze=table_path(data_dir, HISTORY))
    refine(lake)
    return lake.silver.read()


SILVER_SQL = f"SELECT {sql.BRONZE_COLUMNS}, cleaned_text FROM {sql.silver()}"


def refine_capped_run(
    spark: SparkSession, data_dir: str, row_cap: int = 10_000
) -> DataFrame:
    """Refine in production mode with a row limit and return each processed row's destination."""
    lake = create_scratch_lakehouse(spark, "PROD", bronze=table_path(data_dir, HISTORY))
    refine(lake, RefineOptions(row_cap=row_cap))
    length_col = char_length("cleaned_text").alias("cleaned_length")
    return lake.refined("id", "shard", "int_score", length_col)


_LIMITED_BRONZE = """(
    SELECT * FROM bronze_docs
    ORDER BY id NULLS LAST, shard, int_score NULLS LAST, text NULLS LAST LIMIT 10000)"""

CAPPED_RUN_SQL = f"""
SELECT id, shard, int_score, chars AS cleaned_length, if(ok, 'silver', 'dlq') AS destination
FROM {sql.with_validation_columns(_LIMITED_BRONZE)}
"""


def refine_dropping_undecided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine, dropping rows with a null gate result; return dead letters and their failed rules."""
    lake = create_scratch_lakehouse(spark, bronze=table_path(data_dir, HISTORY))
    refine(lake, RefineOptions(on_unknown="drop", name_failed_rules=True))
    return lake.dead_letters.read().select("id", "shard", "int_score", "failed_rules")


DECIDED_REJECTS_SQL = f"""
SELECT id, shard, int_score, failed_rules FROM ({RULE_VERDICTS_SQL})
WHERE NOT (id_present AND text_present AND min_length AND score_range)
"""
