"""Duplicate key detection and change detection for incoming deliveries.

A delivery overwrites whole shards. ``shards`` has a single column, ``shard``, and lists every
incoming shard, including those with no accepted rows.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
    struct,
    when,
)

from corpuslake.functions import fingerprint, sum_if, zero_if_null
from corpuslake.operators.lookups import broadcast_if_small
from corpuslake.operators.profile import MIN_DOCUMENTS, with_features
from corpuslake.sources.scratch import materialize


def get_incoming_shards(bronze: DataFrame) -> DataFrame:
    """Return the distinct shards of a raw delivery, with a broadcast hint if small enough."""
    return broadcast_if_small(bronze.select("shard").distinct())


def detect_shard_changes(
    bronze: DataFrame, delivery: DataFrame, ignoring: Collection[str] = ("landed_at",)
) -> DataFrame:
    """Classify each incoming shard as new, changed or identical relative to bronze.

    Raw rows are compared as multisets on all incoming columns except ``ignoring``. Existing
    shards that are not in the delivery are filtered out before the shuffle.
    """
    compare_cols = [name for name in delivery.columns if name not in ignoring]
    existing = bronze.join(get_incoming_shards(delivery), "shard", "left_semi")
    old_count, new_count = col("old"), col("new")
    unchanged_count = F.sum(least(old_count, new_count))
    status = (
        when(F.sum(old_count) == 0, "new")
        .when(bool_and(old_count == new_count), "identical")
        .otherwise("changed")
    )
    return (
        _count_rows_by_content(existing, delivery, "shard", fingerprint(*compare_cols))
        .groupBy("shard")
        .agg(
            status.alias("status"),
            unchanged_count.alias("rows_kept"),
            (F.sum(old_count) - unchanged_count).alias("rows_dropped"),
            (F.sum(new_count) - unchanged_count).alias("rows_added"),
        )
    )


def find_duplicate_keys(silver: DataFrame) -> DataFrame:
    """Find duplicate ids and flag those whose rows conflict on URL, score or text.

    Nearly all ids are unique, so rows are counted first and only duplicates are compared.
    """
    counts = silver.groupBy("id").agg(count("*").alias("row_count"))
    return (
        silver.select("id", "shard", _content_fingerprint().alias("content"))
        .join(broadcast_if_small(counts.filter(col("row_count") > 1)), "id")
        .groupBy("id", "row_count")
        .agg(
            count_distinct("shard").alias("shards"),
            count_distinct("content").alias("versions"),
        )
        .withColumn("conflicting", col("versions") > 1)
    )


def diff_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ids whose multisets of URL, score and cleaned text differ between two tables."""
    return _label_changes(_find_changed_ids(before, after))


def document_changes(
    silver: DataFrame, delivery: DataFrame, shards: DataFrame
) -> DataFrame:
    """Compute :func:`diff_documents` for silver before and after applying a delivery.

    Shards outside the delivery do not change, so their text is not compared. Their rows are
    only counted, after being filtered to the changed ids ahead of the shuffle.
    """
    changed = materialize(
        _find_changed_ids(silver.join(shards, "shard", "left_semi"), delivery)
    )
    matched = silver.join(broadcast_if_small(changed.select("id")), "id", "left_semi")
    retained_counts = matched.join(shards, "shard", "left_anti").groupBy("id").count()
    retained = zero_if_null("count")
    return _label_changes(
        changed.join(retained_counts, "id", "left").withColumns(
            {
                "rows_before": col("rows_before") + retained,
                "rows_after": col("rows_after") + retained,
            }
        )
    )


def profile_changes(
    silver: DataFrame,
    delivery: DataFrame,
    shards: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the gold rows that a delivery would add, drop or change, scanning silver once."""
    columns = ["domain", "approx_tokens", "int_score"]
    existing = (
        with_features(silver)
        .select("shard", *columns)
        .join(shards.withColumn("replaced", lit(True)), "shard", "left")
        .select(*columns, lit(True).alias("before"), isnull("replaced").alias("after"))
    )
    incoming = with_features(delivery).select(
        *columns, lit(False).alias("before"), lit(True).alias("after")
    )

    def aggregate_snapshot(snapshot: str) -> Column:
        document_count = count_if(snapshot)
        totals = struct(
            document_count.alias("documents"),
            sum_if(col(snapshot), "approx_tokens").alias("tokens"),
            sum_if(col(snapshot), "int_score").alias("score"),
        )
        return when(document_count >= min_documents, totals).alias(snapshot)

    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "dropped")
        .otherwise("changed")
    )
    return (
        existing.unionByName(incoming)
        .groupBy("domain")
        .agg(aggregate_snapshot("before"), aggregate_snapshot("after"))
        .filter(~before.eqNullSafe(after))
        .select(
            "domain",
            change_type.alias("change"),
            before["documents"].alias("documents_before"),
            after["documents"].alias("documents_after"),
            (before["tokens"] / before["documents"]).alias("avg_tokens_before"),
            (after["tokens"] / after["documents"]).alias("avg_tokens_after"),
            (before["score"] / before["documents"]).alias("avg_score_before"),
            (after["score"] / after["documents"]).alias("avg_score_after"),
        )
    )


def _content_fingerprint() -> Column:
    return fingerprint("url", "int_score", "cleaned_text")


def _count_rows_by_content(
    before: DataFrame, after: DataFrame, key: str, content: Column
) -> DataFrame:
    """Count the ``old`` and ``new`` rows for each key and content fingerprint."""
    old = before.withColumn("is_new", lit(False))
    new = after.withColumn("is_new", lit(True))
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(key, content.alias("content"))
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )


def _find_changed_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    return (
        _count_rows_by_content(before, after, "id", _content_fingerprint())
        .groupBy("id")
        .agg(
            F.sum("old").alias("rows_before"),
            F.sum("new").alias("rows_after"),
            bool_or(col("old") != col("new")).alias("differs"),
        )
        .filter("differs")
    )


def _label_changes(changed: DataFrame) -> DataFrame:
    change_type = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "removed")
        .otherwise("changed")
    )
    return changed.select(
        "id", change_type.alias("change"), "rows_before", "rows_after"
    )
