"""Ingest a delivery into an existing lakehouse, overwriting shards with the same name."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from corpuslake.errors import LandingError
from corpuslake.operators.changes import get_incoming_shards
from corpuslake.operators.drift import (
    DEFAULT_DRIFT_THRESHOLDS,
    Floor,
    compute_corpus_profile,
    with_drift_verdict,
)
from corpuslake.operators.lookups import broadcast_if_small
from corpuslake.plans.gold import merge_into_gold, initialize_totals, are_totals_current
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.land import read_source
from corpuslake.plans.refine import (
    HELD,
    REJECTED,
    DEFAULT_REFINE_OPTIONS,
    RefineOptions,
    as_dead_letters,
    finish_run,
    split,
)
from corpuslake.plans.runs import Run, start_run
from corpuslake.schemas import require_columns, merge_schemas
from corpuslake.sources import filesystem
from corpuslake.sources.parquet import DATA_FILES, observe_row_count
from corpuslake.sources.routing import RoutedRows
from corpuslake.sources.scratch import materialize
from corpuslake.sources.shard_folders import folder_name, shard_folder
from corpuslake.sources.versioned import (
    MIXED_PARTITION_PREFIX,
    PART,
    VersionedTable,
    collect_partition_ids,
    write_partitions,
)


def backfill(
    lake: Lakehouse,
    source: str,
    pattern: str = DATA_FILES,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    run: Run | None = None,
) -> DataFrame:
    """Land a delivery and refine only its shards, overwriting shards with the same name.

    Shards are replaced in bronze, silver and the dead letters of all runs. Other shards are only
    rewritten if a compaction or upsert put them in the same partition as a replaced shard. A
    delivery whose types conflict with the stored schema is rejected before any write; with
    ``options.conform_to``, it is converted and landed with that schema.

    Returns every shard now in bronze with its ``action``: added, replaced or kept.
    """
    delivery = _read_delivery(lake, source, pattern, options)
    run = run or start_run(lake)
    shards_df = get_incoming_shards(delivery)
    existing_df = lake.bronze.shard_folders().withColumn("action", lit("replaced"))
    actions_df = shards_df.join(
        existing_df, shard_folder() == col("folder"), "left"
    ).fillna("added")

    finish_run(
        lake,
        run,
        _replace_shards(lake, delivery, shards_df, options, run),
        "silver_backfill",
    )
    landed_df = lake.bronze.read("shard string").distinct()
    return landed_df.join(actions_df.drop("folder"), "shard", "left").fillna("kept")


def admit_delivery(
    lake: Lakehouse,
    source: str,
    pattern: str = DATA_FILES,
    floors: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    run: Run | None = None,
) -> DataFrame:
    """:func:`backfill` shards that meet the drift thresholds, hold the rest, and update gold.

    All shards are validated before any layer is modified. A shard that fails a threshold is
    written in full to ``lake.held_shards`` with its ``verdict`` and stays there until redelivered.
    The hold log records row counts per destination. Reprocessing a delivery is idempotent, even
    after a failure. Returns each delivered shard's metrics and verdict.
    """
    delivery = _read_delivery(lake, source, pattern, options)
    run = run or start_run(lake)
    validated = options.judge(delivery)
    profile_df = compute_corpus_profile(
        validated.rows, "shard", counting=validated.is_accepted
    )
    verdicts_df = materialize(with_drift_verdict(profile_df, floors))
    is_passing = col("verdict") == "pass"

    failed_df = broadcast_if_small(
        verdicts_df.filter(~is_passing).select("shard", "verdict")
    )
    held_df, observation = observe_row_count(
        delivery.join(failed_df, "shard").select(*delivery.columns, "verdict")
    )
    passed_df = broadcast_if_small(verdicts_df.filter(is_passing).select("shard"))
    lake.held_shards.replace_shards(
        held_df, delivered=[shard for (shard,) in passed_df.collect()]
    )

    if lake.silver.exists() and not are_totals_current(lake):
        initialize_totals(lake)
    admitted_df = delivery.join(passed_df, "shard", "left_semi").select(
        *delivery.columns
    )
    counts = _replace_shards(lake, admitted_df, passed_df, options, run)
    finish_run(
        lake, run, counts | {HELD: observation.get["rows"]}, "delivery_admission"
    )
    merge_into_gold(
        lake, admitted_df, options, silver_version=lake.silver.version().number
    )
    return verdicts_df


def _read_delivery(
    lake: Lakehouse, source: str, pattern: str, options: RefineOptions
) -> DataFrame:
    """Read a delivery's raw rows and validate that they are compatible with every layer."""
    spark, bronze = lake.spark, lake.bronze
    mixed_schemas = options.conform_to is not None
    source_dfs = read_source(
        spark, source, bronze.path, pattern, mixed_schemas, lake.name_depth
    )
    delivery = reduce(DataFrame.unionByName, map(options.conformed, source_dfs))
    require_columns(options.judge(delivery).rows.schema, ["shard"])
    if filesystem.list_child_names(spark, bronze.path) and not bronze.is_sharded():
        raise LandingError(
            f"{bronze.path} was not landed by shard, so none can be replaced"
        )
    if lake.silver.exists():
        merge_schemas(lake.silver.read().schema, delivery.schema)
    elif bronze.is_sharded() and not mixed_schemas:
        merge_schemas(bronze.read().schema, delivery.schema)
    return delivery


def _replace_shards(
    lake: Lakehouse,
    delivery: DataFrame,
    shards_df: DataFrame,
    options: RefineOptions,
    run: Run,
) -> dict[str, int]:
    shard_names = lake.bronze.replace_shards(delivery)
    routed = split(lake, delivery, options)
    lake.dead_letters.replace_shards(
        as_dead_letters(routed.read(REJECTED), run, options), shard_names
    )
    routed.discard(REJECTED)
    _commit_shards(lake.silver, routed, shards_df, shard_names)
    return routed.counts


def _commit_shards(
    silver: VersionedTable,
    routed: RoutedRows,
    shards_df: DataFrame,
    shard_names: set[str],
) -> None:
    """Replace shards in silver, pruning the scan to their partitions and multi-shard partitions."""
    staging_dirs, stale_partitions = [routed.folder], []
    if silver.exists():
        is_mixed = col(PART).startswith(MIXED_PARTITION_PREFIX)
        candidates_df = silver.located().filter(
            is_mixed | col(PART).isin([*map(folder_name, shard_names)])
        )
        stale_partitions = collect_partition_ids(
            candidates_df.join(shards_df, "shard", "left_semi")
        )
    if mixed_partitions := [
        part for part in stale_partitions if MIXED_PARTITION_PREFIX in part
    ]:
        retained_df = silver.located(mixed_partitions).join(
            shards_df, "shard", "left_anti"
        )
        staging_dirs.append(silver.draft())
        write_partitions(retained_df, staging_dirs[-1])
    silver.commit(staging_dirs, routed.schema, replacing=stale_partitions)
