"""Size-based join strategy selection for lookup tables joined to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from corpuslake.sources.scratch import materialize_with_totals

BROADCAST_THRESHOLD_KEY = "spark.corpuslake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint only if it is small enough.

    Adaptive query execution (AQE) would make the same choice, but only after shuffling the
    documents. A lookup too large to broadcast uses a sort-merge join instead. Because it is read
    from a checkpoint rather than an aggregate, AQE can split skewed document partitions.
    """
    materialized_df, can_broadcast = materialize_lookup(lookup_df)
    return materialized_df.hint("broadcast" if can_broadcast else "merge")


def materialize_lookup(lookup_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized lookup table and whether it is small enough to broadcast."""
    threshold_bytes = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    materialized_df, totals = materialize_with_totals(
        lookup_df, size=F.sum(_estimate_row_bytes(lookup_df.schema))
    )
    return materialized_df, (totals["size"] or 0) <= threshold_bytes


def _estimate_row_bytes(schema: StructType) -> Column:
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return row_bytes
