"""Input table readers and scratch lakehouse helpers shared by the queries."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corpuslake import schemas
from corpuslake.operators.gate import gate, lazy_gate
from corpuslake.plans.lakehouse import DEV, Lakehouse
from corpuslake.plans.land import land
from corpuslake.plans.refine import refine
from corpuslake.sources.filesystem import join
from corpuslake.sources.scratch import new_scratch_path

HISTORY = "bronze_docs"
DELIVERY = "bronze_incoming"
OFF_SCHEMA = "bronze_offschema"
DEAD_LETTERS = "dead_letters"
AUDIT_LOG = "audit_log"
SCORE_REVISIONS = "score_revisions"
LAKE_OBJECTS = "lake_objects"

# Default query timestamps, fixed so that results are reproducible.
EXPORTED_AT = datetime(2026, 2, 1, tzinfo=UTC)
HISTORY_RUN_AT = datetime(2026, 2, 1, 6, 30, tzinfo=UTC)
DELIVERY_RUN_AT = datetime(2026, 2, 3, 6, 30, tzinfo=UTC)

SCHEMAS = {
    HISTORY: schemas.BRONZE,
    DELIVERY: schemas.BRONZE,
    DEAD_LETTERS: schemas.DEAD_LETTERS,
    AUDIT_LOG: schemas.AUDIT_LOG,
    SCORE_REVISIONS: schemas.SCORE_REVISIONS,
    LAKE_OBJECTS: schemas.LAKE_OBJECTS,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return join(data_dir, f"{table}.parquet")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def accepted(spark: SparkSession, data_dir: str, table: str = HISTORY) -> DataFrame:
    """Return the bronze documents that pass the default quality gate, with their cleaned text."""
    return gate(load(spark, data_dir, table)).accepted


def read_accepted_lazily(
    spark: SparkSession, data_dir: str, table: str = HISTORY
) -> DataFrame:
    """Return the same rows as :func:`accepted`, for reports that read little or no text."""
    return lazy_gate(load(spark, data_dir, table)).accepted


def report_per_batch(build_report: Callable[[str], DataFrame]) -> DataFrame:
    """Union separate historical and incoming reports, with the table name in ``batch``."""
    history_df, incoming_df = (
        build_report(table).select(lit(table).alias("batch"), "*")
        for table in (HISTORY, DELIVERY)
    )
    return history_df.unionByName(incoming_df)


def create_scratch_lakehouse(
    spark: SparkSession, mode: str = DEV, bronze: str | None = None
) -> Lakehouse:
    """Create an empty lakehouse in the shared scratch directory."""
    return Lakehouse.at(
        spark, new_scratch_path(spark, "lakehouse"), mode, bronze=bronze
    )


def create_refined_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a production-mode scratch lakehouse, then ingest and refine the historical batch."""
    lake = create_scratch_lakehouse(spark, "PROD")
    land(spark, table_path(data_dir, HISTORY), lake.bronze.path)
    refine(lake)
    return lake
