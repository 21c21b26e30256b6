"""Apply late-arriving score revisions from the upstream scorer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from corpuslake.operators.ordering import get_latest_per_key


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest ``revised_score`` (possibly null) per id, keeping the highest on a tie."""
    valid_df = revisions_df.filter(col("id").isNotNull()).select(
        "id", "scored_at", "int_score"
    )
    latest_df = get_latest_per_key(valid_df, "id", order_by=["scored_at", "int_score"])
    return latest_df.select("id", col("int_score").alias("revised_score"))


def with_revised_scores(
    documents_df: DataFrame, latest_revisions_df: DataFrame
) -> DataFrame:
    """Overwrite ``int_score`` for each id that has a revision, even if the new score is null.

    ``revised`` flags documents with a revision, and ``score_changed`` those whose score differs.
    The first change to a document's score saves the previous value in ``original_score``.
    """
    has_revision = col("revised").isNotNull()
    old_score = col("int_score")
    new_score = col("revised_score").try_cast(documents_df.schema["int_score"].dataType)
    score_changed = has_revision & ~old_score.eqNullSafe(new_score)
    column_updates = {
        "int_score": when(has_revision, new_score).otherwise(old_score),
        "original_score": _coalesce_original_score(
            documents_df, when(score_changed, old_score)
        ),
        "revised": has_revision,
        "score_changed": score_changed,
    }
    joined_df = documents_df.join(
        latest_revisions_df.withColumn("revised", lit(True)), "id", "left"
    )
    return joined_df.withColumns(column_updates).select(
        *dict.fromkeys([*documents_df.columns, *column_updates])
    )


def with_original_score(documents_df: DataFrame) -> DataFrame:
    """Default a missing ``original_score`` to ``int_score``, so unrevised documents have one."""
    return documents_df.withColumn(
        "original_score", _coalesce_original_score(documents_df, col("int_score"))
    )


def _coalesce_original_score(documents_df: DataFrame, fallback: Column) -> Column:
    existing_columns = (
        ["original_score"] if "original_score" in documents_df.columns else []
    )
    return coalesce(*existing_columns, fallback)
