"""Intermediate results, persisted to shared storage to survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from corpuslake.sources.filesystem import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made the session's checkpoint folder.

    Only a session on a single machine may leave it unset; it gets a temporary folder that is
    removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="corpuslake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        checkpoint_dir = f"file:{temp_dir}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return ManagedFolder(spark, ensure_checkpoint_dir(spark), prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint so that later steps can reuse the rows without recomputation."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_totals(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return global aggregates computed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in totals.items()))
    )
    return checkpointed_df, observation.get
