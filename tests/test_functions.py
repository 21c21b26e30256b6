"""Tests for column functions, using plain Python as the reference implementation."""

import re
from datetime import UTC, date, datetime, timedelta, timezone
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from corpuslake import functions as fn
from corpuslake.sources.literals import create_literal_df
from tests.comparison import collect_sorted_rows

ANY_TEXT = st.text(st.sampled_from(" \t\n\v\f\r") | st.characters(codec="utf-8"))


def evaluate_column_function(spark, function, values, data_type="string") -> list:
    indexed_df = create_literal_df(
        spark, enumerate(values), f"n int, value {data_type}"
    )
    return [
        result
        for _, result in collect_sorted_rows(
            indexed_df.select("n", function(col("value")))
        )
    ]


def enumerate_strings(alphabet: str) -> list[str]:
    return [
        "".join(chars) for size in range(7) for chars in product(alphabet, repeat=size)
    ]


def normalize_whitespace(text: str) -> str:
    return re.sub(r"[\t-\r ]+", " ", text.strip(" "))


def test_clean_text_handles_all_short_whitespace_combinations(spark):
    texts = enumerate_strings(" \t\u00a0x")
    assert evaluate_column_function(spark, fn.clean_text, texts) == [
        normalize_whitespace(text) for text in texts
    ]


@pytest.mark.parametrize("limit", [-2, 0, 1, 3, 5])
def test_is_longer_once_cleaned_matches_normalized_length(spark, limit):
    texts = enumerate_strings(" \v\U0001f600x")
    actual = evaluate_column_function(
        spark, lambda text: fn.is_longer_once_cleaned(text, limit), [*texts, None]
    )
    assert actual == [
        *(len(normalize_whitespace(text)) > limit for text in texts),
        None,
    ]


def test_is_longer_once_cleaned_handles_very_long_text(spark):
    texts = ["x" + " " * 500_000 + "x\n" * 49_999 + suffix for suffix in ("\t ", "x")]
    actual = evaluate_column_function(
        spark, lambda text: fn.is_longer_once_cleaned(text, 100_000), texts
    )
    assert actual == [False, True]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(ANY_TEXT, min_size=40))
def test_text_functions_match_python(spark, texts):
    assert evaluate_column_function(spark, fn.clean_text, texts) == [
        normalize_whitespace(text) for text in texts
    ]
    assert evaluate_column_function(spark, fn.char_length, texts) == [
        len(text) for text in texts
    ]
    assert evaluate_column_function(spark, fn.approx_tokens, texts) == [
        len(text.split(" ")) for text in texts
    ]


def test_clean_text_preserves_unicode_spaces_and_case(spark):
    text = "\u0085A\u00a0\u00a0b\u2028c\u3000\x1c\x1f\U0001f600"
    assert evaluate_column_function(spark, fn.clean_text, [text, " \ta \n"]) == [
        text,
        " a ",
    ]


@pytest.mark.parametrize(
    "function",
    [fn.clean_text, fn.char_length, fn.approx_tokens, fn.url_domain, fn.parse_iso_utc],
)
def test_null_input_returns_null(spark, function):
    assert evaluate_column_function(spark, function, [None]) == [None]


def test_length_threshold_counts_code_points_not_bytes(spark):
    texts = [char * size for char in "xé日\U0001f600" for size in (200, 201)]
    assert (
        evaluate_column_function(
            spark, lambda text: fn.is_longer_than(text, 200), texts
        )
        == [False, True] * 4
    )


def test_words_ignore_case_and_punctuation(spark):
    assert evaluate_column_function(
        spark, fn.words, ["Größe, 日本語—x1\u00a0Y!", "..."]
    ) == [
        ["größe", "日本語", "x1", "y"],
        [],
    ]


def test_url_domain_returns_third_segment_verbatim(spark):
    domains = {
        "https://www.example.test/a/b/c": "www.example.test",
        "https://u@Ex.test:80/x": "u@Ex.test:80",
        "https://a.test?q=1": "a.test?q=1",
        "a.test/x/y": "y",
        "file:///x": "",
        "https://": "",
        "a/b": None,
        "": None,
    }
    assert evaluate_column_function(spark, fn.url_domain, domains) == list(
        domains.values()
    )


def test_paths_split_at_the_last_slash(spark):
    paths = ["a/b/c", "c", "/c", "a/", "a//c", "", "\U0001f600/\U0001f600"]
    assert evaluate_column_function(spark, fn.object_folder, paths) == [
        path.rpartition("/")[0] for path in paths
    ]
    assert evaluate_column_function(spark, fn.object_name, paths) == [
        path.rpartition("/")[2] for path in paths
    ]


def test_distinct_values_have_distinct_fingerprints(spark):
    values = [None, "", ":", "a", "a:", "-1", "1:a", "0:", "-1:"]
    pairs_df = create_literal_df(spark, product(values, repeat=2), "x string, y string")
    assert (
        pairs_df.select(fn.fingerprint("x", "y")).distinct().count() == len(values) ** 2
    )


def test_format_metric_uses_two_decimals_and_no_thousands_separator(spark):
    formatted = evaluate_column_function(
        spark, fn.format_metric, [0.0, 2.4999, 12345.678], "double"
    )
    assert formatted == ["0.00", "2.50", "12345.68"]


def test_ceil_div_is_exact_beyond_double_precision(spark):
    quotients = evaluate_column_function(
        spark, lambda n: fn.ceil_div(n, 2), [0, 1, 2, 2**60 + 1], "bigint"
    )
    assert quotients == [0, 1, 1, 2**59 + 1]


def test_timestamp_functions_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2026, 1, 1),
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 11, 1, 4, 45, 0, 250_000),
    ]
    iso_strings = evaluate_column_function(spark, fn.iso_utc, timestamps, "timestamp")
    assert iso_strings == [ts.isoformat(timespec="microseconds") for ts in timestamps]
    assert evaluate_column_function(spark, fn.parse_iso_utc, iso_strings) == timestamps
    assert evaluate_column_function(spark, fn.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert evaluate_column_function(
        spark, fn.utc_midnight, [date(2026, 3, 8)], "date"
    ) == [datetime(2026, 3, 8)]
    shifted = evaluate_column_function(
        spark, lambda ts: fn.shift(ts, timedelta(days=3)), timestamps, "timestamp"
    )
    assert shifted == [ts + timedelta(hours=72) for ts in timestamps]


def test_parse_iso_utc_returns_null_for_invalid_values_or_formats(spark):
    texts = [
        "2026-02-29T00:00:00",
        "2026-01-01T24:00:00",
        "2026-01-01T00:00:60",
        "2026-01-01T00:00:00.123",
        "2026-01-01T00:00:00+01:00",
        " 2026-01-01T00:00:00",
        "２026-01-01T00:00:00",
        "0000-01-01T00:00:00",
        "2026-01-01",
    ]
    assert evaluate_column_function(spark, fn.parse_iso_utc, texts) == [None] * len(
        texts
    )


def test_run_timestamp_uses_given_time_or_defaults_to_now(spark):
    naive = datetime(2026, 2, 1, 6, 30)
    aware = datetime(2026, 2, 1, 8, 30, tzinfo=timezone(timedelta(hours=2)))
    columns = [
        fn.run_timestamp(ts).alias(f"t{n}") for n, ts in enumerate([naive, aware, None])
    ]
    [(first, second, now)] = collect_sorted_rows(spark.range(1).select(*columns))
    assert first == second == naive
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)
