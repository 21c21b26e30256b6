"""Apply late-arriving score revisions to silver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from corpuslake.operators.gate import QualityGate
from corpuslake.operators.lookups import broadcast_if_small
from corpuslake.operators.revisions import get_latest_revisions, with_revised_scores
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
from corpuslake.plans.runs import StepJournal, start_run
from corpuslake.sources.routing import write_routed
from corpuslake.sources.scratch import materialize
from corpuslake.sources.versioned import PART, WRITE, collect_partition_ids

_RETAINED = "staying"


def apply_score_revisions(
    lake: Lakehouse,
    revisions: DataFrame,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
) -> RefineResult | None:
    """Update silver with the latest scores, moving rows that now fail to the dead-letter table.

    Updated rows keep their initial score as ``original_score``, and the returned counts cover only
    those rows. Only partitions with a changed score are rewritten; finding them reads just ids and
    scores. If no score changes, nothing is written and ``None`` is returned.
    """
    options.refuse_cap()
    silver = lake.silver
    scores = silver.located().select("id", "int_score", WRITE, PART)
    matched_scores = scores.join(
        broadcast_if_small(get_latest_revisions(revisions)), "id"
    )
    stale_scores = materialize(
        matched_scores.filter(~col("int_score").eqNullSafe(col("revised_score")))
    )
    partition_ids = collect_partition_ids(stale_scores)
    if not partition_ids:
        return None

    # Attempts on the same silver version share a run id, so retries cannot duplicate rejects.
    journal = StepJournal(lake.spark, lake.path("state", "score_revision_runs"))
    run_id = journal.once(
        f"silver-{silver.version().number}", lambda: start_run(lake).id
    )
    run = start_run(lake, run_id)

    score_updates = broadcast_if_small(
        stale_scores.select("id", "revised_score").distinct()
    )
    rescored = with_revised_scores(silver.located(partition_ids), score_updates)
    is_changed = col("score_changed")
    is_accepted = QualityGate(rescored, options.rules).is_accepted
    routed = write_routed(
        rescored,
        silver.draft(),
        {_RETAINED: is_accepted | ~is_changed, REJECTED: lit(True)},
        staying={_RETAINED: col(PART)},
        without=["revised", "score_changed"],
        also_count={ACCEPTED: is_accepted & is_changed},
    )
    move_rejects_to_dead_letters(lake, routed, run, options)
    silver.commit([routed.folder], routed.schema, replacing=partition_ids)
    return finish_run(lake, run, routed.counts, "silver_score_revision")
