"""Recursive file listings as DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from corpuslake.sources import filesystem


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List each file's ``object_path`` (relative to ``root``), ``size_bytes`` and ``created_at``.

    No file is opened. Like all of Spark's readers, this skips empty files and names that start
    with ``.`` or ``_``.
    """
    prefix = filesystem.join(filesystem.qualify_path(spark, root), "")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(filesystem.escape_glob(root)).select(
        substr("path", lit(len(prefix) + 1)).alias("object_path"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("created_at"),
    )
