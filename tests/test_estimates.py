"""Tests that approximate aggregations stay within their stated error bounds."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, expr, floor, lit, repeat, when

from corpuslake.operators import sketches
from corpuslake.queries import estimates, sql
from tests.comparison import collect_sorted_rows, run_sql
from tests.tables import make_document, write_parquet_file


def group_rows_by_scope(data_dir: str, columns: str) -> dict[tuple, list[tuple]]:
    """Group accepted rows by crawl dump, plus one corpus-wide group containing every row."""
    groups = defaultdict(list)
    for dump, *row in run_sql(
        f"SELECT dump, {columns} FROM {sql.silver()}", data_dir
    ).fetchall():
        groups["dump", dump].append(row)
        groups["corpus", None].append(row)
    return groups


def assert_heavy_domains(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {d for d, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for domain, estimate, corpus_size in actual:
        assert corpus_size == total and exact_counts[domain] >= 0.004 * total
        assert abs(estimate - exact_counts[domain]) <= 0.001 * total


def test_length_percentile_rank_error_is_within_half_a_percent(spark, any_tables):
    groups = group_rows_by_scope(any_tables, "chars")
    actual = collect_sorted_rows(estimates.approx_length_quantiles(spark, any_tables))
    assert Counter(row[:3] for row in actual) == {
        (*group, p): 1 for group in groups for p in (1, 10, 50, 90, 99)
    }
    for scope, dump, p, doc_count, estimate in actual:
        lengths = [length for (length,) in groups[scope, dump]]
        assert doc_count == len(lengths) and estimate in lengths
        assert (
            sum(length < estimate for length in lengths)
            <= (p + 0.5) * doc_count / 100 + 1
        )
        assert (
            sum(length <= estimate for length in lengths)
            >= (p - 0.5) * doc_count / 100 - 1
        )


def test_length_percentiles_stay_accurate_when_input_exceeds_sketch_size(spark):
    text = repeat(lit("x"), (col("id") / 400).cast("int") + 1).alias("cleaned_text")
    df = spark.range(400_000, numPartitions=70).select(lit("only").alias("dump"), text)
    actual = collect_sorted_rows(
        sketches.estimate_length_quantiles(df), "percentile", "documents", "char_length"
    )
    assert len(actual) == 10
    for percentile, doc_count, length in actual:
        assert doc_count == 400_000 and abs(length - 10 * percentile) <= 5


def test_distinct_counts_are_within_five_percent(spark, any_tables):
    groups = group_rows_by_scope(any_tables, "id, url, domain")
    actual = collect_sorted_rows(estimates.approx_distinct_counts(spark, any_tables))
    assert Counter(row[:2] for row in actual) == dict.fromkeys(groups, 1)
    for scope, dump, doc_count, *approx_counts in actual:
        assert doc_count == len(groups[scope, dump])
        for estimate, values in zip(
            approx_counts, zip(*groups[scope, dump], strict=True), strict=True
        ):
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05)


def test_distinct_counts_stay_accurate_when_input_exceeds_sketch_size(spark):
    df = spark.range(600_000).select(
        (col("id") % 7).cast("string").alias("dump"),
        (col("id") % 200_000).cast("string").alias("id"),
        concat(lit("http://"), "id").alias("url"),
    )
    [corpus_row] = collect_sorted_rows(
        sketches.estimate_distinct_counts(df).filter("scope = 'corpus'")
    )
    assert corpus_row[2:] == pytest.approx(
        (600_000, 200_000, 600_000, 600_000), rel=0.05
    )


def test_finds_heavy_hitter_domains(spark, any_tables):
    domains = run_sql(f"SELECT domain FROM {sql.silver()}", any_tables).fetchall()
    actual = collect_sorted_rows(estimates.approx_heavy_domains(spark, any_tables))
    assert_heavy_domains(actual, Counter(domain for (domain,) in domains))


@pytest.mark.parametrize("order", ["id", "199999 - id", "id * 7919 % 200000"])
def test_finds_heavy_hitters_in_long_tailed_data_regardless_of_order(spark, order):
    position = expr(order)
    host = (
        when(position < 20_000, concat(lit("heavy"), floor(position / 1000)))
        .when(position < 40_000, concat(lit("light"), floor(position / 799)))
        .otherwise(position.cast("string"))
    )
    df = spark.range(200_000, numPartitions=70).select(
        concat(lit("//"), host).alias("url")
    )
    exact_counts = Counter(url[2:] for (url,) in collect_sorted_rows(df))
    assert_heavy_domains(
        collect_sorted_rows(sketches.find_heavy_hitter_domains(df)), exact_counts
    )


def test_sampled_drift_metrics_are_within_five_standard_errors(spark, any_tables):
    actual = collect_sorted_rows(estimates.approx_drift_check(spark, any_tables))
    assert [row[0] for row in actual] == ["bronze_docs", "bronze_incoming"]
    for table, sample_size, quality, length, passed in actual:
        rows = run_sql(
            f"SELECT int_score, chars FROM {sql.silver(table)}", any_tables
        ).fetchall()
        assert abs(sample_size - len(rows) / 10) <= 1.5 * math.sqrt(len(rows)) + 1
        assert passed == (quality >= 2.5 and length >= 500)
        if sample_size >= 30:
            for estimate, values in zip(
                (quality, length), zip(*rows, strict=True), strict=True
            ):
                tolerance = 5 * statistics.pstdev(values) / math.sqrt(sample_size)
                assert abs(estimate - statistics.fmean(values)) <= tolerance


def test_sampling_is_deterministic_and_samples_duplicates_independently(
    spark, tmp_path, configure
):
    for part in range(4):
        write_parquet_file(tmp_path / f"{part}.parquet", [make_document()] * 2500)

    def collect_sample():
        sample_df = sketches.sample_stored_rows(spark.read.parquet(str(tmp_path)), 0.1)
        return collect_sorted_rows(
            sample_df, "_metadata.file_name", "_metadata.row_index"
        )

    multi_partition_sample = collect_sample()
    configure({"spark.sql.files.minPartitionNum": 1})
    assert collect_sample() == multi_partition_sample
    assert abs(len(multi_partition_sample) - 1000) <= 151
