"""Build document keys that tolerate null or duplicate ids, and join results back to documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from corpuslake.llm.tasks import string_column, unique_column_name

_MAX_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(string_column("text"), lit(""))


def document_keys() -> dict[str, Column]:
    """Return the non-null composite key columns ``doc`` and ``variant``.

    Keys sort in document order and are equal only for duplicate rows.
    """
    doc_id = col("doc_id").cast("bigint")
    return {
        "doc": coalesce(doc_id, lit(_MAX_ID_SENTINEL)),
        "variant": xxhash64(doc_id, text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc``, ``variant``, ``text`` and any extra columns."""
    keys = (key.alias(name) for name, key in document_keys().items())
    return docs.select(*keys, text_or_empty().alias("text"), *extra_columns)


def left_join_results(
    df: DataFrame, results: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``results``, which must have at most one row per key, to ``df`` on ``join_keys``.

    The join is null-safe. Only non-key columns of ``results`` overwrite columns of ``df``.
    """
    left_aliases = {name: unique_column_name(df, f"own_{name}") for name in join_keys}
    right_aliases = {
        name: unique_column_name(df, f"found_{name}") for name in results.columns
    }
    # Computing keys before the join lets Spark prune the text column if only the keys need it.
    keyed = df.withColumns({left_aliases[name]: key for name, key in join_keys.items()})
    conditions = [
        col(left_aliases[name]).eqNullSafe(col(right_aliases[name]))
        for name in join_keys
    ]
    joined = keyed.join(results.withColumnsRenamed(right_aliases), conditions, "left")
    result_columns = {
        name: col(alias)
        for name, alias in right_aliases.items()
        if name not in join_keys
    }
    return joined.withColumns(result_columns).drop(
        *left_aliases.values(), *right_aliases.values()
    )
