"""Shared CLI option groups, and helpers that build library objects from parsed arguments.

An option group maps each flag to its ``argparse`` keyword arguments.
"""

import os
from argparse import Namespace
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corpuslake.operators.drift import DEFAULT_DRIFT_THRESHOLDS, Floor
from corpuslake.operators.gate import MIN_LENGTH, MIN_SCORE, standard_rules
from corpuslake.plans.lakehouse import DEV, Lakehouse
from corpuslake.plans.land import with_shard_name
from corpuslake.plans.refine import RefineOptions
from corpuslake.plans.runs import Run, start_run
from corpuslake.schemas import BRONZE
from corpuslake.sources import read_shards, write_table
from corpuslake.sources.parquet import DATA_FILES

OptionGroup = dict[str, dict]


def option(flag: str, help: str, **kwargs) -> OptionGroup:
    """Create a group containing a single option. Combine groups with ``|``."""
    help_text = (
        f"{help} (default: %(default)s)" if kwargs.get("default") is not None else help
    )
    return {flag: {"help": help_text, **kwargs}}


def flag_option(flag: str, help: str) -> OptionGroup:
    """Create a boolean option that takes no value."""
    return option(flag, help, action="store_true")


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a key-value pair."""
    key, value = text.split("=", 1)
    return key, value


SESSION_OPTIONS = {
    **option("--master", "Spark master, unless spark-submit sets it"),
    **option(
        "--conf",
        "a Spark setting as KEY=VALUE",
        type=setting,
        action="append",
        default=[],
    ),
}

LAKEHOUSE_OPTIONS = {
    **option("--root", "folder or URI that holds all tables", required=True),
    **option("--mode", f"{DEV} or any other name (default: $ENV_MODE, else {DEV})"),
    **option("--bronze", "landing zone, if it is not under the root"),
    **option("--warehouse", "catalog database or JDBC URL for gold and the audit log"),
    **option(
        "--name-depth",
        "path segments that name a source file's shard",
        type=int,
        default=1,
    ),
}


def build_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    """Build a lakehouse from :data:`LAKEHOUSE_OPTIONS`."""
    mode = args.mode or os.environ.get("ENV_MODE", DEV)
    kwargs = {
        "bronze": args.bronze,
        "warehouse": args.warehouse,
        "name_depth": args.name_depth,
    }
    return Lakehouse.at(spark, args.root, mode, **kwargs)


SOURCE_OPTIONS = {
    **option("--source", "file, folder or glob of Parquet files", required=True),
    **option("--pattern", "file names to read", default=DATA_FILES),
}


def source(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the files specified by :data:`SOURCE_OPTIONS`."""
    return read_shards(spark, args.source, args.pattern)


def read_source_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the raw documents specified by :data:`SOURCE_OPTIONS` and add their shard names."""
    return with_shard_name(source(spark, args), args.name_depth)


QUALITY_GATE_OPTIONS = {
    **option(
        "--min-length", "texts must be longer than this", type=int, default=MIN_LENGTH
    ),
    **option("--min-score", "scores must reach this", type=int, default=MIN_SCORE),
    **option(
        "--on-unknown",
        "what becomes of rows that only lack a score",
        choices=["reject", "drop"],
        default="reject",
    ),
    **flag_option(
        "--name-failed-rules", "store the rules that each dead letter missed"
    ),
}


def gate(args: Namespace) -> RefineOptions:
    """Build the quality gate configuration from :data:`QUALITY_GATE_OPTIONS`."""
    rules = standard_rules(args.min_length, args.min_score)
    return RefineOptions(
        rules, args.on_unknown, name_failed_rules=args.name_failed_rules
    )


SCHEMA_OPTION = option(
    "--schema", "the declared columns of bronze, as 'name type, ...'"
)
MIXED_SCHEMAS_OPTION = flag_option(
    "--mixed-schemas", "accept files whose schemas differ"
)


def schema(args: Namespace) -> StructType:
    """Parse the schema from :data:`SCHEMA_OPTION`, defaulting to the standard bronze schema."""
    return StructType.fromDDL(args.schema) if args.schema else BRONZE


REFINE_OPTIONS = QUALITY_GATE_OPTIONS | MIXED_SCHEMAS_OPTION | SCHEMA_OPTION


def build_refine_options(args: Namespace) -> RefineOptions:
    """Build the options for reading and validating raw files from :data:`REFINE_OPTIONS`."""
    return replace(gate(args), conform_to=schema(args) if args.mixed_schemas else None)


DRIFT_THRESHOLD_OPTIONS = {
    f"--min-{threshold.metric.replace('_', '-')}": {
        "help": "drift floor (default: %(default)s)",
        "type": float,
        "default": threshold.minimum,
    }
    for threshold in DEFAULT_DRIFT_THRESHOLDS
}


def build_drift_thresholds(args: Namespace) -> list[Floor]:
    """Build the drift thresholds from :data:`DRIFT_THRESHOLD_OPTIONS`."""
    return [
        Floor(threshold.metric, getattr(args, f"min_{threshold.metric}"))
        for threshold in DEFAULT_DRIFT_THRESHOLDS
    ]


RUN_OPTIONS = {
    **option("--run-id", "repeat or resume this run", type=int),
    **option("--at", "the run's time (default: now)", type=datetime.fromisoformat),
}


def start_or_resume_run(lake: Lakehouse, args: Namespace) -> Run:
    """Start or resume the run specified by :data:`RUN_OPTIONS`."""
    return start_run(lake, args.run_id, args.at)


FORMAT_OPTION = option("--format", "format of the output", default="parquet")
OUTPUT_OPTIONS = (
    option("--output", "new folder for the result (default: print its first rows)")
    | FORMAT_OPTION
)


def output(df: DataFrame, args: Namespace) -> None:
    """Write or print a DataFrame according to :data:`OUTPUT_OPTIONS`."""
    if args.output is None:
        df.show(truncate=60)
    elif args.format == "csv":
        write_table(df, args.output, args.format, header="true")
    else:
        write_table(df, args.output, args.format)
