"""Helpers for reading bronze as a file stream and running micro-batch queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.sources.parquet import DATA_FILES

# By default Spark skips files over a week older than the newest, which would drop late shards.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a streaming query."""

    interval: str | None = None
    """Trigger interval, e.g. ``"5 minutes"``. If unset, process the available files and stop."""
    max_files: int | None = None
    """Maximum number of files per micro-batch. The rest are deferred to later batches."""


DEFAULT_TRIGGER_CONFIG = Pace()


def read_bronze_stream(lake: Lakehouse, schema: StructType, pace: Pace) -> DataFrame:
    """Stream each bronze file once. Files must be written atomically and never overwritten.

    A missing or null ``landed_at`` defaults to the file's modification time.
    """
    reader = lake.spark.readStream.schema(schema).options(
        pathGlobFilter=DATA_FILES, recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if pace.max_files is not None:
        reader = reader.option("maxFilesPerTrigger", pace.max_files)
    timestamp_cols = ["landed_at"] if "landed_at" in schema.names else []
    landed_at = coalesce(*timestamp_cols, "_metadata.file_modification_time")
    return reader.parquet(lake.bronze.path).withColumn("landed_at", landed_at)


def start(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    lake: Lakehouse,
    name: str,
    pace: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the streaming query ``name``. The last batch is replayed after a crash.

    A stream's batch metadata is stored in its checkpoint folder, so both are reset together.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", lake.path("streams", name))
        .trigger(**trigger)
        .start()
    )
