"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from corpuslake import Lakehouse, cli
from corpuslake.cli.commands import COMMANDS
from corpuslake.queries.housekeeping import small_file_report
from corpuslake.schemas import SCORE_REVISIONS
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.tables import LANDED_AT, make_document, write_parquet_file


@pytest.fixture
def run(lake):
    """Return a function that runs a CLI command on the test lakehouse and returns its exit code."""
    return lambda *args: cli.main([*args, "--root", lake.root, "--mode", lake.mode])


@pytest.fixture
def source(tmp_path):
    rows = [
        make_document("a"),
        make_document("b", shard="s2"),
        make_document("c", int_score=None),
    ]
    return write_parquet_file(tmp_path / "source.parquet", rows)


def test_stages_run_individually(run, lake, source):
    assert run("land", "--source", source) == run("verify", "--source", source) == 0
    assert [run(stage) for stage in ("refine", "compact", "profile", "drift")] == [
        0
    ] * 4
    assert_rows_equal(lake.gold.read(), [("a.test", 2, 120.0, 3.0)])


def test_export_writes_silver_as_plain_parquet(spark, run, lake, source, tmp_path):
    output_path = str(tmp_path / "export")
    assert (
        run("refine", "--bronze", source) == run("export", "--output", output_path) == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path), collect_sorted_rows(lake.silver.read())
    )
    assert run("export", "--output", output_path) == cli.EXIT_FAILURE


def test_threshold_breach_and_error_have_different_exit_codes(run, source, caplog):
    assert run("drift") == cli.EXIT_FAILURE
    assert (
        run("run", "--source", source, "--min-avg-quality", "4")
        == cli.EXIT_CHECK_FAILED
    )
    assert run("drift", "--min-avg-char-length", "601") == cli.EXIT_CHECK_FAILED
    assert "avg_char_length is 600.00, below its floor of 601.0" in caplog.text
    assert (
        run("profile", "--only-if-healthy", "--min-avg-quality", "4")
        == cli.EXIT_CHECK_FAILED
    )


def test_mode_is_read_from_environment(spark, lake, source, monkeypatch):
    monkeypatch.setenv("ENV_MODE", "staging")
    assert (
        cli.main(["refine", "--root", lake.root, "--bronze", source, "--row-cap", "1"])
        == 0
    )
    audit_df = Lakehouse.at(spark, lake.root).audit_log.read()
    assert collect_sorted_rows(audit_df, "env_mode", "records_processed_clean") == [
        ("STAGING", 1)
    ]


def test_maintenance_commands_use_same_silver_table(
    run, lake, source, tmp_path, capsys
):
    updates_path = write_parquet_file(
        tmp_path / "newer.parquet",
        [make_document("b", crawled_at=LANDED_AT, int_score=1)],
    )
    revision_rows = [{"id": "a", "int_score": 5}, {"id": "c", "int_score": 4}]
    revisions_path = write_parquet_file(
        tmp_path / "late.parquet", revision_rows, SCORE_REVISIONS
    )
    commands = [
        ("backfill", "--source", source),
        ("merge-gold", "--source", source),
        ("screen", "--source", updates_path),
        ("upsert", "--source", updates_path),
        ("revise-scores", "--source", revisions_path),
        ("replay", "--source", revisions_path),
        ("repair-dlq", "--output", str(tmp_path / "repaired")),
        ("cluster", "--files", "2"),
        ("unused",),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)
    assert collect_sorted_rows(lake.silver.read(), "id", "int_score") == [
        ("a", 5),
        ("b", 1),
        ("c", 4),
    ]
    assert lake.silver.unused_folders()[0] in capsys.readouterr().out


def test_streams_process_landed_shards(run, lake, source):
    assert (
        run("land", "--source", source)
        == run("stream", "gold", "--max-files", "1")
        == 0
    )
    assert_rows_equal(lake.gold.read(), [("a.test", 2, 120.0, 3.0)])
    assert (
        run("release-days", "--min-avg-quality", "4")
        == run("release-days")
        == cli.EXIT_CHECK_FAILED
    )
    assert (
        run("lift-hold")
        == run("release-days")
        == run("unquarantine", "--run-id", "1")
        == 0
    )
    assert collect_sorted_rows(lake.silver.read(), "id") == [("a",), ("b",)]


def test_stream_uses_declared_schema(run, lake, source):
    assert run("land", "--source", source) == 0
    assert (
        run("stream", "refine", "--schema", "id string, text string, int_score bigint")
        == 0
    )
    assert lake.silver.read().columns == [
        "id",
        "text",
        "int_score",
        "landed_at",
        "cleaned_text",
    ]


def test_reports_can_be_printed_and_saved(spark, run, source, tmp_path, capsys):
    assert run("refine", "--bronze", source) == run("report", "reject-causes") == 0
    assert "null_score" in capsys.readouterr().out

    output_args = ["--output", str(tmp_path / "verdicts"), "--format", "csv"]
    assert (
        run("learn-floors")
        == run("compare", "learned-floors", "--source", source, *output_args)
        == 0
    )
    saved_df = spark.read.csv(str(tmp_path / "verdicts"), header=True)
    assert set(collect_sorted_rows(saved_df, "shard", "passed")) == {
        ("s1", "true"),
        ("s2", "true"),
    }


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--master" in capsys.readouterr().out


def test_query_result_can_be_saved(spark, sample_tables, tmp_path):
    output_path = str(tmp_path / "report")
    command = [
        "query",
        "small_file_report",
        "--data",
        sample_tables,
        "--output",
        output_path,
    ]
    assert cli.main(command) == 0
    expected_df = small_file_report(spark, sample_tables)
    assert_rows_equal(spark.read.parquet(output_path), collect_sorted_rows(expected_df))
