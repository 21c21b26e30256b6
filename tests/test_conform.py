"""Tests for schema reports and type casting."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from corpuslake.operators.conform import conform_to_schema, describe_schema
from corpuslake.queries.intake import schema_report
from corpuslake.sources.literals import create_literal_df
from tests.comparison import assert_rows_equal, collect_sorted_rows

DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("source", "target", "conversions"),
    [
        (
            "string",
            "bigint",
            [(" +03\n", 3), ("-0", 0), ("3.0", None), ("３", None), ("", None)],
        ),
        (
            "string",
            "bigint",
            [(str(2**63 - 1), 2**63 - 1), (str(2**63), None), (None, None)],
        ),
        (
            "double",
            "bigint",
            [(3.0, 3), (2.5, None), (float("nan"), None), (1e30, None)],
        ),
        ("bigint", "int", [(7, 7), (2**40, None)]),
        ("bigint", "string", [(-12, "-12")]),
        ("date", "timestamp", [(date(2026, 3, 8), datetime(2026, 3, 8))]),
        ("timestamp_ntz", "timestamp", [(DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP)]),
        (
            "string",
            "timestamp",
            [
                ("2026-03-08T02:30:00", DST_GAP_TIMESTAMP),
                ("2026-03-08 04:30:00+02:00", DST_GAP_TIMESTAMP),
                ("2026-03-08", datetime(2026, 3, 8)),
                ("soon", None),
            ],
        ),
        ("array<int>", "bigint", [([1], None)]),
    ],
)
def test_values_cast_losslessly_or_become_null(
    spark, configure, ansi, source, target, conversions
):
    configure({"spark.sql.ansi.enabled": ansi})
    df = create_literal_df(
        spark, enumerate(raw for raw, _ in conversions), f"n int, value {source}"
    )
    conformed_df = conform_to_schema(
        df, StructType.fromDDL(f"n int, value {target}"), {"value": "lost"}
    )
    assert conformed_df.dtypes[1] == ("value", target)
    assert collect_sorted_rows(conformed_df) == [
        (n, expected, raw is not None and expected is None)
        for n, (raw, expected) in enumerate(conversions)
    ]


def test_adds_missing_columns_as_typed_nulls_and_drops_extra_columns(spark):
    df = create_literal_df(spark, [("x", "a")], "extra string, id string")
    conformed_df = conform_to_schema(
        df, StructType.fromDDL("id string, score double"), {"score": "lost"}
    )
    assert conformed_df.dtypes == [
        ("id", "string"),
        ("score", "double"),
        ("lost", "boolean"),
    ]
    assert_rows_equal(conformed_df, [("a", None, False)])


def test_describe_schema_preserves_column_order(spark):
    df = create_literal_df(spark, [], "id string, tags array<int>")
    assert_rows_equal(
        describe_schema(df), [(1, "id", "string"), (2, "tags", "array<int>")]
    )


def test_schema_report_does_not_depend_on_rows(spark, any_tables):
    response_type = "struct<mime_type:string,http_status:int>"
    assert_rows_equal(
        schema_report(spark, any_tables),
        [
            ("id", 1, 1, "string", "bigint", "retyped", True),
            ("text", 2, 3, "string", "string", "same", True),
            ("url", 3, 2, "string", "string", "same", True),
            ("int_score", 4, 4, "bigint", "string", "retyped", True),
            ("score", 5, 5, "double", "float", "retyped", False),
            ("language", 6, 6, "string", "string", "same", False),
            ("language_score", 7, None, "double", None, "missing", False),
            ("token_count", 8, None, "bigint", None, "missing", False),
            ("dump", 9, 7, "string", "string", "same", False),
            ("crawled_at", 10, 8, "timestamp", "date", "retyped", False),
            ("shard", 11, 11, "string", "string", "same", False),
            ("landed_at", 12, 12, "timestamp", "timestamp", "same", False),
            ("response", None, 9, None, response_type, "extra", False),
            ("tags", None, 10, None, "array<string>", "extra", False),
        ],
    )
