"""Tests for order-dependent operators, using Python sorting as the reference."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from corpuslake.operators.ordering import (
    limit_ordered_rows,
    get_latest_per_key,
    compute_running_totals,
)
from corpuslake.sources.literals import create_literal_df
from tests.comparison import assert_rows_equal, collect_sorted_rows


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    amounts = random.Random(1).choices(range(-5, 50), k=500)
    df = create_literal_df(spark, enumerate(amounts), "n int, amount int").repartition(
        5
    )
    cumulative_df, totals = compute_running_totals(
        df, [col("n")], rank=lit(1), so_far=col("amount")
    )
    assert totals == {"rank": 500, "so_far": sum(amounts)}
    assert collect_sorted_rows(cumulative_df, "rank", "so_far") == list(
        enumerate(accumulate(amounts), start=1)
    )


def test_deduplication_keeps_latest_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", None, 9),
        ("a", 1, None),
        ("a", 1, 2),
        (None, None, None),
        ("b", None, None),
    ]
    df = create_literal_df(spark, rows * 2, "key string, at int, other int")
    assert_rows_equal(
        get_latest_per_key(df, "key", ["at"]),
        [("a", 1, 2), (None, None, None), ("b", None, None)],
    )


def test_rows_with_maps_can_be_deduplicated(spark):
    df = spark.range(4).selectExpr("'a' AS key", "id", "map(id, id) AS extra")
    assert get_latest_per_key(df, "key", ["id"]).collect() == [("a", 3, {3: 3})]


@pytest.mark.parametrize("limit", [0, 1, 40, 150, 290, 1000])
def test_ordered_limit_returns_first_rows_with_skewed_or_null_keys(spark, limit):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, "hot", f"k{rng.randrange(99)}"]),
            rng.choice([None, *range(9)]),
        )
        for _ in range(300)
    ]
    limited_df = limit_ordered_rows(
        create_literal_df(spark, rows, "id string, n int"), limit, ["id", "n"]
    )
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    assert_rows_equal(limited_df, sorted_rows[:limit])
