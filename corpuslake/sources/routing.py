"""Route rows to multiple outputs in a single pass over the input.

Writing each output with its own filter would read and clean the corpus once per output. Instead,
the large route is committed to its table in place, and only the small side routes are copied.
All outputs come from the same pass, so they are mutually exclusive.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, when
from pyspark.sql.types import StructType

from corpuslake.sources import filesystem
from corpuslake.sources.filesystem import ManagedFolder
from corpuslake.sources.parquet import read_shards, save
from corpuslake.sources.versioned import MIXED_PARTITION_PREFIX, PART, WRITE

_ROUTE_COLUMN = "routed_to"


@dataclass(frozen=True)
class RoutedRows:
    """A staged write to a versioned table, with the row count of each route.

    The side routes must be discarded before the write is committed.
    """

    folder: ManagedFolder
    schema: StructType
    counts: dict[str, int]

    def read(self, route: str) -> DataFrame:
        """Read the rows written to a side route."""
        spark = self.folder.spark
        path = filesystem.join(self.folder.path, _route_subfolder(route))
        filesystem.make_folder(spark, path)
        return read_shards(spark, filesystem.escape_glob(path), schema=self.schema)

    def discard(self, route: str) -> None:
        """Delete a side route's files once its rows are stored elsewhere."""
        self.folder.discard(_route_subfolder(route))


def write_routed(
    df: DataFrame,
    folder: ManagedFolder,
    routes: Mapping[str, Column],
    staying: Mapping[str, Column],
    without: Sequence[str] = (),
    also_count: Mapping[str, Column] | None = None,
) -> RoutedRows:
    """Write each row to the first route whose condition is true, dropping unmatched rows.

    ``staying`` maps each route that will be committed to its partition expression; all others are
    side routes. ``also_count`` names additional conditions to count rows for. Columns in
    ``without`` are only used by the conditions and are dropped before the write.
    """
    route = coalesce(*(when(condition, name) for name, condition in routes.items()))
    routed_df = df.withColumn(_ROUTE_COLUMN, route).filter(
        col(_ROUTE_COLUMN).isNotNull()
    )
    partition_exprs = (
        when(col(_ROUTE_COLUMN) == name, expr) for name, expr in staying.items()
    )
    partitioned_df = routed_df.withColumn(
        PART,
        coalesce(*partition_exprs, concat(lit(MIXED_PARTITION_PREFIX), _ROUTE_COLUMN)),
    )

    observation = Observation()
    count_conditions = {
        **{name: col(_ROUTE_COLUMN) == name for name in routes},
        **(also_count or {}),
    }
    count_exprs = (
        count_if(condition).alias(name) for name, condition in count_conditions.items()
    )
    output_df = partitioned_df.observe(observation, *count_exprs).drop(
        _ROUTE_COLUMN, WRITE, *without
    )
    save(output_df, folder.path, partition_by=[PART])
    return RoutedRows(folder, output_df.drop(PART).schema, observation.get)


def _route_subfolder(route: str) -> str:
    return f"{PART}={MIXED_PARTITION_PREFIX}{route}"
