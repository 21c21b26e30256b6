"""Streaming bronze-to-silver refinement of incoming shards."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.refine import (
    DEFAULT_REFINE_OPTIONS,
    RefineOptions,
    finish_run,
    split,
    move_rejects_to_dead_letters,
)
from corpuslake.plans.runs import StepJournal, Run, start_run
from corpuslake.schemas import BRONZE
from corpuslake.sources.routing import RoutedRows
from corpuslake.streaming.intake import (
    DEFAULT_TRIGGER_CONFIG,
    Pace,
    read_bronze_stream,
    start,
)


class IdempotentBatchWriter:
    """Writes micro-batches so that a replay creates no duplicates in any output.

    A replayed batch reuses the run id of its first attempt, so its dead letters and audit record
    are overwritten. Silver records that run id in the same commit that appends the rows.
    """

    def __init__(self, lake: Lakehouse, name: str, options: RefineOptions):
        options.refuse_cap()
        self.lake = lake
        self.name = name
        self.options = options
        self._run_ids = StepJournal(lake.spark, lake.path("streams", name, "runs"))
        self._last_run_id: int | None = None

    def run_of(self, batch_id: int) -> Run:
        """Return the run for a batch, assigning a run id on the first attempt."""
        self._last_run_id = self._run_ids.once(
            f"batch-{batch_id}",
            lambda: start_run(self.lake, after=self._last_run_id).id,
        )
        return start_run(self.lake, self._last_run_id)

    def store(self, routed: RoutedRows, batch_id: int) -> None:
        """Append accepted rows to silver, dead-letter the rejected rows and log the run."""
        run = self.run_of(batch_id)
        silver = self.lake.silver
        move_rejects_to_dead_letters(self.lake, routed, run, self.options)
        if silver.holds_run(self.name, run.id):
            routed.folder.discard()
        else:
            last_run = {self.name: run.id}
            silver.commit(
                [routed.folder], routed.schema, replacing=(), last_run=last_run
            )
        finish_run(self.lake, run, routed.counts)


def refine_stream(
    lake: Lakehouse,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    schema: StructType = BRONZE,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
    name: str = "refine",
) -> StreamingQuery:
    """Refine each bronze file exactly once into silver, the dead-letter queue and the audit log."""
    writer = IdempotentBatchWriter(lake, name, options)

    def refine_batch(bronze_df: DataFrame, batch_id: int) -> None:
        writer.store(split(lake, bronze_df, options), batch_id)

    return start(read_bronze_stream(lake, schema, pace), refine_batch, lake, name, pace)
