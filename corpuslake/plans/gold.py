"""Build and publish the domain profile."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from corpuslake.operators.changes import get_incoming_shards
from corpuslake.operators.profile import (
    TOTAL_COLUMNS,
    roll_up_totals,
    domain_profile,
    gold_sort_order,
    profile_from_totals,
    aggregate_totals,
)
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.refine import DEFAULT_REFINE_OPTIONS, RefineOptions
from corpuslake.sources import Table
from corpuslake.sources.scratch import materialize
from corpuslake.sources.versioned import (
    PART,
    WRITE,
    mixed_partition,
    collect_partition_ids,
)

log = logging.getLogger(__name__)

_SHARD_TOTALS = "shard_domain_totals"
_DOMAIN_TOTALS = "domain_totals"
_SILVER_VERSION = "silver"


def publish(profile_df: DataFrame, target: Table) -> int:
    """Overwrite a table with a domain profile, largest domain first, and return the row count."""
    row_count = target.replace(profile_df.orderBy(*gold_sort_order()))
    log.info("published %d domain(s)", row_count)
    return row_count


def build_gold(lake: Lakehouse) -> int:
    """Profile the stored silver table and publish the result, without a drift check."""
    return publish(domain_profile(lake.silver.read()), lake.gold)


def initialize_totals(lake: Lakehouse) -> None:
    """Initialize the incremental state for :func:`merge_into_gold` from silver.

    The first merge calls this automatically. Call it again after any change to silver that was
    not merged, such as a full refine run, an upsert or late-arriving scores.
    """
    lineage = {_SILVER_VERSION: lake.silver.version().number}
    lake.state(_SHARD_TOTALS).replace(
        _compute_shard_totals(lake.silver.read()), lineage
    )


def are_totals_current(lake: Lakehouse) -> bool:
    """Return whether the stored totals are known to match the current silver version."""
    lineage = lake.state(_SHARD_TOTALS).version().last_runs
    return lineage.get(_SILVER_VERSION) == lake.silver.version().number


def merge_into_gold(
    lake: Lakehouse,
    delivery: DataFrame,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    silver_version: int = -1,
) -> int:
    """Incrementally update gold from a raw delivery, replacing shards with the same name.

    Totals are stored per (shard, domain) and per domain. A merge subtracts a replaced shard's old
    totals from the domain totals and adds the new ones, so cost scales with the delivery size and
    the number of domains, and no other documents are read. The merge is idempotent.
    Callers that applied the same change to silver should pass the resulting ``silver_version``.
    """
    incoming_df = _compute_shard_totals(options.judge(delivery).accepted)
    lineage = {_SILVER_VERSION: silver_version}
    shard_totals = lake.state(_SHARD_TOTALS)
    domain_totals = lake.state(_DOMAIN_TOTALS)
    if not shard_totals.exists() and lake.silver.exists():
        initialize_totals(lake)
    # Each merge writes both tables once. Initialization or an interrupted merge desyncs them.
    if shard_totals.version().number != domain_totals.version().number:
        domain_totals.replace(roll_up_totals(shard_totals.read(), "domain"))

    if shard_totals.exists():
        incoming_df = materialize(incoming_df)
        shards_df = get_incoming_shards(delivery)
        affected_partitions = collect_partition_ids(
            shard_totals.located().join(shards_df, "shard", "left_semi")
        )
        existing_df = shard_totals.located(affected_partitions).drop(WRITE)
        retained_df, stale_df = (
            existing_df.join(shards_df, "shard", how)
            for how in ("left_anti", "left_semi")
        )
        shard_totals.replace_parts(
            affected_partitions, retained_df.unionByName(incoming_df), lineage
        )
        retractions_df = stale_df.select(
            "domain", *((-col(name)).alias(name) for name in TOTAL_COLUMNS)
        )
        subtotals_df = (
            domain_totals.read()
            .unionByName(retractions_df)
            .unionByName(incoming_df.drop("shard", PART))
        )
    else:
        shard_totals.replace(incoming_df, lineage)
        subtotals_df = shard_totals.read()
    domain_totals.replace(
        roll_up_totals(subtotals_df, "domain").filter(greatest(*TOTAL_COLUMNS) > 0)
    )
    return publish(profile_from_totals(domain_totals.read()), lake.gold)


def _compute_shard_totals(silver: DataFrame) -> DataFrame:
    """Aggregate totals per shard and domain, clustered so each shard spans few partitions."""
    totals_df = aggregate_totals(silver, "shard", "domain").hint("rebalance", "shard")
    return totals_df.withColumn(PART, mixed_partition())
