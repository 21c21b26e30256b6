"""Upsert into silver, keeping the latest version of each document id.

A delivery is validated and deduplicated by id before silver is scanned. Versions are then compared
on their narrow columns, and a silver partition is rewritten only if it contains a superseded row.
"""

import math
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, pmod, struct

from corpuslake.functions import fingerprint
from corpuslake.operators.conform import conform_to_schema
from corpuslake.operators.lookups import broadcast_if_small
from corpuslake.operators.ordering import get_latest_per_key, version_sort_key
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.refine import (
    ACCEPTED,
    REJECTED,
    DEFAULT_REFINE_OPTIONS,
    RefineOptions,
    RefineResult,
    finish_run,
    move_rejects_to_dead_letters,
)
from corpuslake.plans.runs import Run, start_run
from corpuslake.schemas import require_columns, merge_schemas
from corpuslake.sources import VersionedTable
from corpuslake.sources.routing import write_routed
from corpuslake.sources.scratch import materialize
from corpuslake.sources.versioned import (
    PART,
    WRITE,
    mixed_partition,
    collect_partition_ids,
)

VERSION_ORDER = ("crawled_at", "landed_at", "int_score", "cleaned_text", "url")

_TEXT_COLUMNS = ("text", "cleaned_text")
_ROWS_PER_BUCKET = 250_000
_MIN_BUCKETS = 4


def upsert(
    lake: Lakehouse,
    delivery: DataFrame,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    run: Run | None = None,
    order_by: Sequence[str] = VERSION_ORDER,
) -> RefineResult:
    """Merge a raw delivery into silver, keeping the highest-ranked row per id by ``order_by``.

    The result is independent of load order, so loads can be replayed or reordered. Rejected, stale
    and duplicate rows trigger no rewrite, and silver is updated in a single commit. Rows with a
    null id are rejected regardless of the rules.
    """
    validated = options.judge(delivery)
    silver = lake.silver
    require_columns(validated.rows.schema, order_by)
    if silver_exists := silver.exists():
        merge_schemas(silver.read().schema, validated.rows.schema)
    run = run or start_run(lake)
    is_accepted_with_id = validated.is_accepted & col("id").isNotNull()
    routes = {
        ACCEPTED: is_accepted_with_id,
        REJECTED: validated.is_rejected | validated.is_accepted,
    }
    routed = write_routed(validated.rows, silver.draft(), routes, staying={})
    move_rejects_to_dead_letters(lake, routed, run, options)

    latest_df = get_latest_per_key(routed.read(ACCEPTED), "id", order_by)
    bucket = _id_bucket(lake, routed.counts[ACCEPTED])
    if not silver_exists:
        silver.replace(latest_df.withColumn(PART, bucket))
    elif routed.counts[ACCEPTED]:
        _merge_into_silver(silver, materialize(latest_df), order_by, bucket)
    routed.folder.discard()
    return finish_run(lake, run, routed.counts, "silver_upsert")


def _id_bucket(lake: Lakehouse, row_count: int) -> Column:
    """Bucket ids by ranges of their shuffle partition number to avoid a second shuffle."""
    num_partitions = int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(_MIN_BUCKETS, math.ceil(row_count / _ROWS_PER_BUCKET))
    return mixed_partition(
        "ids", floor(pmod(F.hash("id"), num_partitions) / num_partitions * num_buckets)
    )


def _merge_into_silver(
    silver: VersionedTable,
    source_df: DataFrame,
    order_by: Sequence[str],
    bucket: Column,
) -> None:
    target_schema = source_df.schema[:].add(WRITE, "string").add(PART, "string")

    def compare_versions(
        version_key: Column, candidates: DataFrame | None = None
    ) -> DataFrame:
        """Match rows by id and flag target keys that are greater (``ahead``) or equal (``level``)."""
        partition_ids = None
        source_keys = source_df.select("id", version_key.alias("offer"))
        if candidates is not None:
            if not (partition_ids := collect_partition_ids(candidates)):
                return candidates
            source_keys = source_keys.join(
                broadcast_if_small(candidates.select("id")), "id", "left_semi"
            )
        target_df = conform_to_schema(silver.located(partition_ids), target_schema)
        target_keys = target_df.select("id", WRITE, PART, version_key.alias("rank"))
        joined_df = target_keys.join(broadcast_if_small(source_keys), "id")
        comparison_exprs = "rank > offer AS ahead", "rank = offer AS level"
        return materialize(joined_df.selectExpr("id", WRITE, PART, *comparison_exprs))

    # Text columns are read only to break ties, and shuffled only if the row hashes differ.
    leading_cols = takewhile(lambda name: name not in _TEXT_COLUMNS, order_by)
    prefix_comparison = compare_versions(struct("id", *leading_cols))
    hash_comparison = compare_versions(
        fingerprint(*source_df.columns), candidates=prefix_comparison.filter("level")
    )
    full_comparison = compare_versions(
        version_sort_key(source_df, "id", order_by),
        candidates=hash_comparison.filter("NOT level"),
    )
    up_to_date_df = prefix_comparison.filter("ahead").union(
        hash_comparison.filter("level")
    )
    skipped_ids = broadcast_if_small(
        up_to_date_df.union(full_comparison.filter("ahead OR level"))
        .select("id")
        .distinct()
    )

    output_df = source_df.join(skipped_ids, "id", "left_anti").withColumn(PART, bucket)
    superseded_df = prefix_comparison.join(skipped_ids, "id", "left_anti")
    if partition_ids := collect_partition_ids(superseded_df):
        superseded_ids = broadcast_if_small(superseded_df.select("id").distinct())
        retained_df = silver.located(partition_ids).join(
            superseded_ids, "id", "left_anti"
        )
        output_df = retained_df.unionByName(output_df, allowMissingColumns=True)
    silver.replace_parts(partition_ids, output_df)
