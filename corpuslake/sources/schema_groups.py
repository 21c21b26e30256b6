"""Read a landing zone whose files have conflicting column types.

Spark applies one schema to a whole scan and fails on incompatible files. To avoid this, the
Parquet footers are read first, in parallel, and the files of each schema are scanned separately.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace, sha2, when

from corpuslake.sources.filesystem import escape_glob, qualify_path
from corpuslake.sources.parquet import (
    DATA_FILES,
    limit_listing_parallelism,
    read_shards,
    strict_load,
)
from corpuslake.sources.scratch import materialize_with_totals

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def file_schemas(
    spark: SparkSession, path: str, pattern: str = DATA_FILES
) -> DataFrame:
    """Return each file's ``uri`` and its ``columns`` as a string (null if Arrow cannot open it)."""
    schemes = _ARROW_SCHEMES

    # Nested and self-contained, so that executors need Arrow but not this package.
    def read_footers(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        def read_schema_string(uri):
            scheme, rest = quote(uri, safe=":/@%").split(":", 1)
            try:
                fs, file_path = FileSystem.from_uri(
                    f"{schemes.get(scheme, scheme)}:{rest}"
                )
                schema = pq.read_schema(file_path, filesystem=fs)
            except (OSError, pa.ArrowException):
                return None
            return ", ".join(f"{column.name}: {column.type}" for column in schema)

        for batch in batches:
            schema_strings = [
                read_schema_string(uri) for uri in batch["uri"].to_pylist()
            ]
            yield batch.append_column("columns", pa.array(schema_strings, pa.string()))

    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    files_df = strict_load(spark, reader.format("binaryFile"), path)
    uris_df = files_df.select(col("_metadata.file_path").alias("uri"))
    return uris_df.mapInArrow(read_footers, "uri string, columns string")


def read_by_schema(
    spark: SparkSession, path: str, pattern: str = DATA_FILES
) -> list[DataFrame]:
    """Return one DataFrame per distinct schema among the matching files.

    If ``path`` or a folder has a uniform schema, it is loaded as a single path. Files are loaded
    individually only for folders with mixed schemas or subfolders. If Arrow lacks the connector
    or credentials that Spark has, Spark reads the footers instead. This fallback is slower, and
    raises an error if a file really is unreadable.
    """
    folder = regexp_replace("uri", "/[^/]*$", "").alias("folder")
    schema_key = coalesce(sha2("columns", 256), lit("")).alias("kind")
    is_uniform = F.min("kind") == F.max("kind")
    files_df, totals = materialize_with_totals(
        file_schemas(spark, path, pattern).select("uri", folder, schema_key),
        files=count("*"),
        kind=when(is_uniform, F.min("kind")),
    )
    if not totals["files"]:
        raise FileNotFoundError(f"no file like {pattern} at {path}")
    if totals["kind"]:
        return [_open(spark, path, pattern)]

    schema_keys = dict(
        files_df.groupBy("folder").agg(when(is_uniform, F.min("kind"))).collect()
    )
    schema_by_folder = {
        name: schema_keys[name]
        for name in _find_fully_matched_folders(
            list(schema_keys), qualify_path(spark, path)
        )
    }
    schema_by_folder = _infer_missing_schemas(
        spark, schema_by_folder, lambda name: _try_merge_schemas(spark, name, pattern)
    )
    schema_by_folder = {
        name: schema_key for name, schema_key in schema_by_folder.items() if schema_key
    }
    remaining_df = files_df.filter(
        col("folder").isin([*schema_keys.keys() - schema_by_folder.keys()])
    ).select("uri", "kind")
    schema_by_file = _infer_missing_schemas(
        spark,
        dict(remaining_df.collect()),
        lambda name: _open(spark, name, pattern).schema.json(),
    )

    paths_by_schema: dict[str, list[str]] = {}
    for uri, schema_key in sorted((schema_by_folder | schema_by_file).items()):
        paths_by_schema.setdefault(schema_key, []).append(_uri_to_path(uri))
    return [read_shards(spark, paths, pattern) for paths in paths_by_schema.values()]


def _find_fully_matched_folders(folders: list[str], source: str) -> list[str]:
    """Return the leaf data folders whose files are all matched by ``source``."""
    ancestors = {
        folder[:end]
        for folder in folders
        for end, char in enumerate(folder)
        if char == "/"
    }

    def get_depth(uri: str) -> int:
        return len([segment for segment in uri.split("/") if segment])

    return [
        folder
        for folder in folders
        if folder not in ancestors and get_depth(folder) >= get_depth(source)
    ]


def _infer_missing_schemas(
    spark: SparkSession, schema_keys: dict, infer_schema: Callable[[str], str | None]
) -> dict:
    """Infer, in parallel, the schemas that Arrow could not read."""
    unresolved_uris = [
        uri for uri, schema_key in schema_keys.items() if schema_key == ""
    ]
    with limit_listing_parallelism(spark), ThreadPoolExecutor() as pool:
        return schema_keys | dict(
            zip(
                unresolved_uris,
                pool.map(infer_schema, map(_uri_to_path, unresolved_uris)),
                strict=True,
            )
        )


def _try_merge_schemas(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the merged schema as JSON, or ``None`` if the files conflict or one is unreadable.

    The caller distinguishes the two failures by reading the files individually.
    """
    try:
        return read_shards(spark, folder, pattern).schema.json()
    except (Py4JJavaError, PySparkException):
        return None


def _open(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read files known to share a schema, so it can be inferred from a single footer."""
    reader = spark.read.format("parquet").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return strict_load(spark, reader, path)


def _uri_to_path(uri: str) -> str:
    return escape_glob(unquote(uri))
