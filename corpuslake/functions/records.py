"""Unpivot one wide row into several narrow rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def records(rows: Iterable[Mapping[str, object]]) -> Column:
    """Generate one row per mapping. Keys are column names; values are columns or literals."""
    structs = (
        struct(*(lit(value).alias(key) for key, value in row.items())) for row in rows
    )
    return inline(array(*structs))
