"""Word or byte spans within a document, stored as a column of ``(start, end)`` pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from corpuslake.llm.arrays import (
    to_list_array,
    span_mask,
    flatten_list_array,
    merge_spans,
)

# Spans are zero-based and end-exclusive.
SPANS_TYPE = "array<struct<start:int,end:int>>"


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's ``start`` and ``end`` rows into ``removed_spans``.

    Spans are deduplicated, so the length of the text limits how many are collected.
    """
    distinct_spans = collect_set(struct("start", "end"))
    return spans.groupBy("doc", "variant").agg(distinct_spans.alias("removed_spans"))


def to_arrow(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.Array:
    """Convert spans to an Arrow column. The spans must be sorted by row."""
    bounds = [pa.array(values, pa.int32()) for values in (starts, ends)]
    return to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), row_ids, row_count
    )


def from_arrow(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in an Arrow column."""
    spans, row_ids = flatten_list_array(column)
    return row_ids, spans.field("start").to_numpy(), spans.field("end").to_numpy()


def merge_with_mask(
    column: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the column with its spans merged, and a mask of the ragged array elements covered."""
    row_ids, starts, ends = merge_spans(*from_arrow(column))
    mask = span_mask(offsets[-1], offsets[row_ids] + starts, offsets[row_ids] + ends)
    return to_arrow(row_ids, starts, ends, len(column)), mask
