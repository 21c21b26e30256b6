"""Running array code inside Spark tasks, on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpuslake.llm.arrays import run_offsets, slices_by_size
from corpuslake.llm.texts import Texts
from corpuslake.sources.filesystem import create_file
from corpuslake.sources.scratch import new_scratch_path

Columns = Mapping[str, np.ndarray | pa.Array | list]
Batches = Iterator[pa.RecordBatch]

# Small enough for a chunk's working arrays to stay in the processor's cache.
CHUNK_BYTES = 1 << 19

_SMALL_TABLE_RATIO = 32
_PACKAGE = __name__.partition(".")[0]
_registered_sessions = WeakSet()


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Turn each partition's Arrow batches into rows, which ``work`` yields as named arrays."""
    ship_package(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            if len(batch := _to_record_batch(columns, fields)):
                yield batch
        _release_memory()

    run.__name__ = _get_function_name(work)
    return rows.mapInArrow(run, struct)


def apply_text_udf(
    spark: SparkSession,
    measure: Callable[..., Columns],
    schema: str,
    *inputs: Column | str,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A struct of what ``measure(texts, *inputs)`` computes for each chunk of rows.

    Only the text and the inputs travel to Python; all other columns stay in the JVM.
    """
    ship_package(spark)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(arguments: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = map(pa.RecordBatch.from_struct_array, arguments)
        for chunk, texts in iter_text_chunks(batches, chunk_bytes):
            yield _to_record_batch(
                measure(texts, *chunk.columns[1:]), fields
            ).to_struct_array()
        _release_memory()

    run.__name__ = _get_function_name(measure)
    # Otherwise a filter on the result is pushed down with a second copy of the call.
    once = arrow_udf(run, struct).asNondeterministic()
    return once(F.struct(string_column(text).alias("text"), *inputs))


def with_text_columns(
    rows: DataFrame,
    measure: Callable[..., Columns],
    schema: str,
    *inputs: Column | str,
    **options,
) -> DataFrame:
    """Add the fields of :func:`measured` as columns."""
    packed = unique_column_name(rows, "measured")
    wide = rows.withColumn(
        packed, apply_text_udf(rows.sparkSession, measure, schema, *inputs, **options)
    )
    names = wide.schema[packed].dataType.names
    return wide.withColumns({name: col(packed)[name] for name in names}).drop(packed)


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices with about ``chunk_bytes`` in their ``text`` column. A longer text is not cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in slices_by_size(sizes, chunk_bytes):
            yield batch[rows], Texts.of(batch["text"][rows])


def rechunk_by_key(batches: Batches, key: str, chunk_bytes: int) -> Batches:
    """Batches sorted by an integer key, cut anew into chunks that split no key.

    A chunk holds about ``chunk_bytes``, or one larger group, so callers must bound their groups.
    """
    unfinished = []
    for batch in batches:
        batch = pa.concat_batches([*unfinished, batch])
        bounds = run_offsets(batch[key].to_numpy())
        sizes = np.full(len(batch), 8 * batch.num_columns)
        for column in batch.columns:
            if column.type in (pa.binary(), pa.large_binary()):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        *finished, last = slices_by_size(
            np.add.reduceat(sizes, bounds[:-1]), chunk_bytes
        )
        for groups in finished:
            yield batch[bounds[groups.start] : bounds[groups.stop]]
        unfinished = [batch[bounds[last.start] :]]
    yield from unfinished


def string_column(name: str) -> Column:
    """A column as strings, even if it holds only untyped nulls."""
    return col(name).cast("string")


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that hides none of the caller's."""
    taken = {column.lower() for column in rows.columns}
    name = f"_{stem}"
    while name in taken:
        name = f"_{name}"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The number of tasks that the session's owner chose for a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_small_table(rows: DataFrame) -> DataFrame:
    """Merge partitions, down to one per core, of rows that are far smaller than the corpus.

    Shuffles are sized for the texts. Starting Python or a file for each such partition of a table
    of ids would cost more than the work.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return rows.coalesce(
        max(cores, get_shuffle_partitions(spark) // _SMALL_TABLE_RATIO)
    )


def ship_package(spark: SparkSession) -> None:
    """Let executors import this package, including those that join the application later."""
    context = spark.sparkContext
    if context in _registered_sessions:
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, _PACKAGE)}.zip"
    create_file(spark, path, content.getvalue())
    context.addPyFile(path)
    _registered_sessions.add(context)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    def typed(values, kind: pa.DataType) -> pa.Array:
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    arrays = [typed(columns[field.name], field.type) for field in fields]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)


def _release_memory() -> None:
    """Workers outlive their tasks, and idle ones would hold on to all that those had freed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _get_function_name(work: Callable) -> str:
    return getattr(work, "func", work).__name__.strip("_")
