"""CLI subcommands. Each handler's docstring is used as its help text."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import SparkSession

from corpuslake import streaming
from corpuslake.cli import options
from corpuslake.cli.options import (
    DRIFT_THRESHOLD_OPTIONS,
    FORMAT_OPTION,
    QUALITY_GATE_OPTIONS,
    LAKEHOUSE_OPTIONS,
    MIXED_SCHEMAS_OPTION,
    OUTPUT_OPTIONS,
    REFINE_OPTIONS,
    RUN_OPTIONS,
    SCHEMA_OPTION,
    SOURCE_OPTIONS,
    OptionGroup,
    option,
    flag_option,
)
from corpuslake.errors import BreachError
from corpuslake.operators.storage import TARGET_FILE_BYTES
from corpuslake.plans import deliveries, gold, guards, layout, recovery, updates
from corpuslake.plans.end_to_end import BREACH, run_lakehouse
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.land import land, verify_landing
from corpuslake.plans.quarantine import refine_with_quarantine, release_from_quarantine
from corpuslake.plans.refine import refine
from corpuslake.plans.reports import COMPARISONS, REPORTS
from corpuslake.plans.upsert import VERSION_ORDER, upsert
from corpuslake.queries.index import available_queries

_MIB = 1024 * 1024
_COPY_OUTPUT_OPTION = option("--output", "new folder for the copy", required=True)
_STREAMS = {
    "refine": streaming.refine_stream,
    "gold": streaming.maintain_gold,
    "gate-counts": streaming.maintain_gate_counts,
    "drift": streaming.maintain_drift_report,
}

Handler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A subcommand's handler and options."""

    handler: Handler
    options: OptionGroup


COMMANDS: dict[str, Command] = {}


def _register_command(name: str, *groups: OptionGroup) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        flags = {flag: kwargs for group in groups for flag, kwargs in group.items()}
        COMMANDS[name] = Command(handler, flags)
        return handler

    return register


def _name_argument(registry: dict) -> OptionGroup:
    return option("name", "one of: %(choices)s", choices=list(registry), metavar="NAME")


@_register_command(
    "run",
    LAKEHOUSE_OPTIONS,
    SOURCE_OPTIONS,
    REFINE_OPTIONS,
    DRIFT_THRESHOLD_OPTIONS,
    RUN_OPTIONS,
    option("--retries", "retries per stage", type=int, default=1),
    option("--retry-seconds", "wait before a retry", type=float, default=300),
    option("--trusted-root", "screen for poisoning against this lakehouse's silver"),
)
def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run all five stages, or resume a stopped run with --run-id."""
    lake = options.build_lakehouse(spark, args)
    baseline = args.trusted_root and guards.load_or_fit_baseline(
        Lakehouse.at(spark, args.trusted_root)
    )
    stages_df = run_lakehouse(
        lake,
        args.source,
        args.pattern,
        options=options.build_refine_options(args),
        floors=options.build_drift_thresholds(args),
        trusted_history=baseline,
        run=options.start_or_resume_run(lake, args),
        retries=args.retries,
        retry_delay=timedelta(seconds=args.retry_seconds),
    )
    stages_df.show()
    if any(stage["status"] == BREACH for stage in stages_df.collect()):
        raise BreachError("the drift gate kept this run from being published")


@_register_command("land", LAKEHOUSE_OPTIONS, SOURCE_OPTIONS, MIXED_SCHEMAS_OPTION)
def _land(spark: SparkSession, args: Namespace) -> None:
    """Copy source shards into bronze."""
    bronze = options.build_lakehouse(spark, args).bronze
    land(
        spark,
        args.source,
        bronze.path,
        args.pattern,
        args.mixed_schemas,
        args.name_depth,
    )


@_register_command(
    "refine",
    LAKEHOUSE_OPTIONS,
    REFINE_OPTIONS,
    RUN_OPTIONS,
    option("--row-cap", "refine only this many rows, as a trial", type=int),
    flag_option("--quarantine-shards", "set aside the shards that miss a floor"),
    DRIFT_THRESHOLD_OPTIONS,
)
def _refine(spark: SparkSession, args: Namespace) -> None:
    """Overwrite silver with valid bronze rows, and store rejected rows and an audit record."""
    lake = options.build_lakehouse(spark, args)
    refine_options = replace(options.build_refine_options(args), row_cap=args.row_cap)
    run = options.start_or_resume_run(lake, args)
    if args.quarantine_shards:
        verdicts_df = refine_with_quarantine(
            lake, options.build_drift_thresholds(args), refine_options, run
        )
        verdicts_df.filter("verdict != 'pass'").show(truncate=False)
    else:
        refine(lake, refine_options, run)


@_register_command(
    "compact",
    LAKEHOUSE_OPTIONS,
    option(
        "--target-mib",
        "file size to aim for",
        type=int,
        default=TARGET_FILE_BYTES // _MIB,
    ),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in silver."""
    layout.compact(options.build_lakehouse(spark, args).silver, args.target_mib * _MIB)


@_register_command(
    "profile",
    LAKEHOUSE_OPTIONS,
    flag_option("--only-if-healthy", "check the floors first"),
    DRIFT_THRESHOLD_OPTIONS,
)
def _profile(spark: SparkSession, args: Namespace) -> None:
    """Publish silver's domain profile to gold."""
    lake = options.build_lakehouse(spark, args)
    if args.only_if_healthy:
        guards.publish_if_healthy(
            lake.silver.read(), lake.gold, options.build_drift_thresholds(args)
        )
    else:
        gold.build_gold(lake)


@_register_command("drift", LAKEHOUSE_OPTIONS, DRIFT_THRESHOLD_OPTIONS)
def _check_drift(spark: SparkSession, args: Namespace) -> None:
    """Check silver's mean score and mean length against the drift thresholds."""
    guards.drift_gate(
        options.build_lakehouse(spark, args), options.build_drift_thresholds(args)
    )


@_register_command("verify", LAKEHOUSE_OPTIONS, SOURCE_OPTIONS)
def _verify(spark: SparkSession, args: Namespace) -> None:
    """Verify that bronze contains exactly the rows of each source shard."""
    bronze = options.build_lakehouse(spark, args).bronze
    verify_landing(spark, args.source, bronze.path, args.pattern, args.name_depth)


@_register_command(
    "screen",
    LAKEHOUSE_OPTIONS,
    SOURCE_OPTIONS,
    QUALITY_GATE_OPTIONS,
    flag_option("--relearn", "learn from the current silver first"),
)
def _screen(spark: SparkSession, args: Namespace) -> None:
    """Check a batch for data poisoning against the baseline fitted on silver."""
    lake = options.build_lakehouse(spark, args)
    accepted_df = (
        options.gate(args).judge(options.read_source_batch(spark, args)).accepted
    )
    guards.screen_delivery(
        lake, guards.load_or_fit_baseline(lake, args.relearn), accepted_df
    )


@_register_command("learn-floors", LAKEHOUSE_OPTIONS)
def _learn_thresholds(spark: SparkSession, args: Namespace) -> None:
    """Learn drift floors from silver's shards, for 'compare learned-floors'."""
    lake = options.build_lakehouse(spark, args)
    guards.store_learned_thresholds(lake, lake.silver.read()).show()


@_register_command(
    "admit",
    LAKEHOUSE_OPTIONS,
    SOURCE_OPTIONS,
    REFINE_OPTIONS,
    DRIFT_THRESHOLD_OPTIONS,
    RUN_OPTIONS,
)
def _admit(spark: SparkSession, args: Namespace) -> None:
    """Load a batch through all layers to gold, holding back shards that fail the drift checks."""
    lake = options.build_lakehouse(spark, args)
    thresholds = options.build_drift_thresholds(args)
    refine_options = options.build_refine_options(args)
    run = options.start_or_resume_run(lake, args)
    shards_df = deliveries.admit_delivery(
        lake, args.source, args.pattern, thresholds, refine_options, run
    )
    shards_df.groupBy("verdict").count().show()


@_register_command(
    "backfill", LAKEHOUSE_OPTIONS, SOURCE_OPTIONS, REFINE_OPTIONS, RUN_OPTIONS
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Ingest and refine a batch, overwriting only the shards it contains."""
    lake = options.build_lakehouse(spark, args)
    run = options.start_or_resume_run(lake, args)
    shards_df = deliveries.backfill(
        lake, args.source, args.pattern, options.build_refine_options(args), run
    )
    shards_df.groupBy("action").count().show()


@_register_command(
    "upsert",
    LAKEHOUSE_OPTIONS,
    SOURCE_OPTIONS,
    QUALITY_GATE_OPTIONS,
    RUN_OPTIONS,
    option(
        "--order-by",
        "columns whose greatest row wins",
        nargs="+",
        default=VERSION_ORDER,
    ),
)
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch into silver by id, keeping the latest version of each document."""
    lake = options.build_lakehouse(spark, args)
    batch_df = options.read_source_batch(spark, args)
    upsert(
        lake,
        batch_df,
        options.gate(args),
        options.start_or_resume_run(lake, args),
        args.order_by,
    )


@_register_command(
    "merge-gold",
    LAKEHOUSE_OPTIONS,
    SOURCE_OPTIONS,
    QUALITY_GATE_OPTIONS,
    flag_option(
        "--reseed", "start from silver again, after other jobs have changed it"
    ),
)
def _merge_gold(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update gold from a batch, without reading any other documents."""
    lake = options.build_lakehouse(spark, args)
    if args.reseed:
        gold.initialize_totals(lake)
    gold.merge_into_gold(
        lake, options.read_source_batch(spark, args), options.gate(args)
    )


@_register_command(
    "revise-scores", LAKEHOUSE_OPTIONS, SOURCE_OPTIONS, QUALITY_GATE_OPTIONS
)
def _revise_scores(spark: SparkSession, args: Namespace) -> None:
    """Apply the score revisions in --source to silver."""
    lake = options.build_lakehouse(spark, args)
    updates.apply_score_revisions(lake, options.source(spark, args), options.gate(args))


@_register_command("replay", LAKEHOUSE_OPTIONS, SOURCE_OPTIONS, QUALITY_GATE_OPTIONS)
def _replay_dlq(spark: SparkSession, args: Namespace) -> None:
    """Replay dead-letter rows that pass validation with the score revisions in --source."""
    lake = options.build_lakehouse(spark, args)
    recovery.replay_dead_letters(
        lake, options.source(spark, args), options.gate(args).rules
    )


@_register_command("repair-dlq", LAKEHOUSE_OPTIONS, _COPY_OUTPUT_OPTION)
def _repair_dlq(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the dead-letter queue without the duplicates caused by retries."""
    runs_df = recovery.repair_dead_letters(
        options.build_lakehouse(spark, args).dead_letters, args.output
    )
    runs_df.filter("writes > 1").show()


@_register_command(
    "cluster",
    LAKEHOUSE_OPTIONS,
    option("--files", "the most files to write", type=int, required=True),
)
def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Rewrite silver so that each file covers a narrow range of scores."""
    silver = options.build_lakehouse(spark, args).silver
    layout.write_clustered(silver.read(), silver, args.files)


@_register_command(
    "expose",
    LAKEHOUSE_OPTIONS,
    option("--name", "a name in the session's catalog", required=True),
)
def _create_view(spark: SparkSession, args: Namespace) -> None:
    """Create a SQL view that always reads the current version of silver in place."""
    options.build_lakehouse(spark, args).silver.expose(args.name)


@_register_command("export", LAKEHOUSE_OPTIONS, _COPY_OUTPUT_OPTION, FORMAT_OPTION)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export silver's current rows as a plain table that can be read without this library."""
    options.output(options.build_lakehouse(spark, args).silver.read(), args)


@_register_command("unused", LAKEHOUSE_OPTIONS)
def _list_unused_dirs(spark: SparkSession, args: Namespace) -> None:
    """List the directories that silver no longer uses. Nothing is deleted."""
    for path in options.build_lakehouse(spark, args).silver.unused_folders():
        print(path)


@_register_command(
    "stream",
    _name_argument(_STREAMS),
    LAKEHOUSE_OPTIONS,
    SCHEMA_OPTION,
    QUALITY_GATE_OPTIONS,
    option("--every", "keep running at this interval, such as '5 minutes'"),
    option("--max-files", "the most files in one batch", type=int),
)
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query over the bronze files it has not yet processed."""
    lake = options.build_lakehouse(spark, args)
    trigger = streaming.Pace(args.every, args.max_files)
    _STREAMS[args.name](
        lake, options.gate(args), options.schema(args), trigger
    ).awaitTermination()
    if args.name == "gold":
        streaming.fold_gold(lake)


@_register_command(
    "release-days",
    LAKEHOUSE_OPTIONS,
    SCHEMA_OPTION,
    QUALITY_GATE_OPTIONS,
    DRIFT_THRESHOLD_OPTIONS,
)
def _release_days(spark: SparkSession, args: Namespace) -> None:
    """Refine newly ingested days. If a day fails a drift check, hold it and all later days."""
    lake = options.build_lakehouse(spark, args)
    thresholds = options.build_drift_thresholds(args)
    query = streaming.release_healthy_days(
        lake, thresholds, options.gate(args), options.schema(args)
    )
    query.awaitTermination()
    if hold_start := streaming.held_since(lake):
        raise BreachError(f"everything landed since {hold_start} is held")


@_register_command("lift-hold", LAKEHOUSE_OPTIONS)
def _lift_hold(spark: SparkSession, args: Namespace) -> None:
    """Let release-days release new days again, after a breach has been dealt with."""
    streaming.lift_hold(options.build_lakehouse(spark, args))


@_register_command(
    "unquarantine",
    LAKEHOUSE_OPTIONS,
    option("--run-id", "the run that set the rows aside", type=int, required=True),
    option("--where", "SQL condition on the rows to release", default="true"),
)
def _release_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Add a run's quarantined rows to silver. Each run can be released only once."""
    release_from_quarantine(
        options.build_lakehouse(spark, args), args.run_id, args.where
    )


@_register_command("report", _name_argument(REPORTS), LAKEHOUSE_OPTIONS, OUTPUT_OPTIONS)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Generate a report from the lakehouse tables."""
    options.output(REPORTS[args.name](options.build_lakehouse(spark, args)), args)


@_register_command(
    "compare",
    _name_argument(COMPARISONS),
    LAKEHOUSE_OPTIONS,
    SOURCE_OPTIONS,
    OUTPUT_OPTIONS,
)
def _compare(spark: SparkSession, args: Namespace) -> None:
    """Compare a batch with the lakehouse before ingesting it."""
    lake = options.build_lakehouse(spark, args)
    batch_df = options.read_source_batch(spark, args)
    options.output(COMPARISONS[args.name](lake, batch_df), args)


@_register_command(
    "query",
    _name_argument(available_queries()),
    option("--data", "folder with one <table>.parquet per table", required=True),
    OUTPUT_OPTIONS,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of exported tables."""
    options.output(available_queries()[args.name](spark, args.data), args)
