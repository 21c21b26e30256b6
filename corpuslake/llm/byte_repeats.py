"""Exact substring deduplication: remove every long repeated byte string using suffix arrays.

1. Texts are split into overlapping *fragments*: runs of windows with the same minimum q-gram hash,
   the *anchor*. Identical windows have the same anchor, so shuffling by anchor co-locates them.
2. A fragment with a unique anchor contains no duplicates and is filtered out before the shuffle.
3. Each task sorts all suffixes of its fragments by bucket-pointer refinement. Identical windows are
   then adjacent in the suffix array, where they are compared byte for byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    pmod,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from corpuslake.llm import arrays, spans
from corpuslake.llm.identity import left_join_results, document_keys, select_keyed_texts
from corpuslake.llm.sieve import is_duplicate_hash, with_duplicate_hashes
from corpuslake.llm.suffix_array import build_suffix_array
from corpuslake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_shuffle_partitions,
    iter_text_chunks,
    rechunk_by_key,
    with_text_columns,
)
from corpuslake.llm.texts import Texts, uint64_windows
from corpuslake.llm.workspace import Workspace
from corpuslake.operators.lookups import broadcast_if_small

_FRAGMENT_SCHEMA = (
    "doc bigint, variant bigint, start int, anchor bigint, size int, fragment binary"
)
_MATCH_SCHEMA = "doc bigint, variant bigint, start int, end int, contested binary"
_RESULT_SCHEMA = f"n_bytes bigint, n_removed bigint, removed_spans {spans.SPANS_TYPE}, kept_bytes binary"

_SORT_CHUNK_BYTES = 1 << 20
_MIN_GROUP_CAPACITY = 1 << 18
_FRAGMENT_WINDOWS = 4096
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, group_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte window that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary. ``group_bytes`` limits the size of one anchor's fragments
    in a task and does not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (merged byte ranges) and ``kept_bytes``,
    which is binary because a span can split a multi-byte character. Null and empty texts have no
    bytes. Every row counts as an occurrence, so duplicate rows match each other. Ids, extra columns
    and empty tables follow the conventions of this package.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    with Workspace(docs.sparkSession) as workspace:
        candidates = with_duplicate_hashes(
            select_keyed_texts(docs), partial(_anchor_hashes, length=length)
        )
        fragments, totals = workspace.store_with_totals(
            map_batches(
                candidates, partial(_extract_fragments, length=length), _FRAGMENT_SCHEMA
            ),
            size=F.sum("size"),
        )
        target_bytes = (totals["size"] or 0) // (
            2 * get_shuffle_partitions(workspace.spark)
        )
        groups = _group_by_anchor(
            fragments, min(group_bytes, max(target_bytes, _MIN_GROUP_CAPACITY))
        )
        partitioned = groups.repartition("group").sortWithinPartitions("group")
        matches = workspace.store(
            map_batches(
                partitioned,
                partial(_find_duplicate_spans, length=length),
                _MATCH_SCHEMA,
            )
        )
        duplicates = matches.filter("contested IS NULL").unionByName(
            _find_cross_group_duplicates(matches.filter("contested IS NOT NULL"))
        )
        spans_by_doc = workspace.keep(spans.collect_spans_by_document(duplicates))
    annotated = left_join_results(docs, spans_by_doc.hint("merge"), document_keys())
    return with_text_columns(
        annotated, _remove_byte_spans, _RESULT_SCHEMA, "removed_spans"
    )


def _find_anchor_runs(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Return the hash, row, start and window count of each run of windows sharing a minimizer."""
    n_blocks = max(1, length // 24)
    hashes = arrays.rolling_hashes(
        arrays.mix64(uint64_windows(texts.data)[:-8].copy()), n_blocks, stride=8
    )
    packed_keys = hashes & ~_POSITION_MASK
    packed_keys |= np.arange(len(hashes), dtype=np.uint64)
    minimizers = arrays.rolling_min(packed_keys, length - 8 * n_blocks + 1)
    is_valid = arrays.valid_window_mask(texts.offsets, length)[: len(minimizers)]
    bounds = arrays.run_offsets(minimizers, is_valid)
    is_valid_run = is_valid[bounds[:-1]]
    starts = bounds[:-1][is_valid_run]
    counts = np.diff(bounds)[is_valid_run]
    anchors = hashes[minimizers[starts] & _POSITION_MASK]
    return anchors, arrays.positions_to_row_ids(texts.offsets, starts), starts, counts


def _anchor_hashes(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    return _find_anchor_runs(texts, length)[:2]


def _extract_fragments(batches: Batches, length: int) -> Iterator[Columns]:
    for chunk, texts in iter_text_chunks(batches):
        anchors, rows, starts, counts = _find_anchor_runs(texts, length)
        # Periodic text yields consecutive runs with the same anchor; merge them into one fragment.
        positions = starts - texts.offsets[rows]
        bounds = arrays.run_offsets(anchors, rows, positions // _FRAGMENT_WINDOWS)
        first_runs = bounds[:-1]
        last_runs = bounds[1:] - 1
        is_duplicate = is_duplicate_hash(
            anchors[first_runs], rows[first_runs], chunk["recurring"]
        )
        first_runs = first_runs[is_duplicate]
        last_runs = last_runs[is_duplicate]
        fragments = texts.excerpts(
            starts[first_runs], starts[last_runs] + counts[last_runs] + length - 1
        )
        yield {
            "doc": chunk["doc"].take(rows[first_runs]),
            "variant": chunk["variant"].take(rows[first_runs]),
            "start": positions[first_runs],
            "anchor": anchors[first_runs].view(np.int64),
            "size": fragments.sizes,
            "fragment": fragments.to_arrow(),
        }


def _group_by_anchor(fragments: DataFrame, capacity: int) -> DataFrame:
    """Add the ``group`` shuffle key, salting skewed anchors and flagging them as ``split``."""
    skewed_anchors = broadcast_if_small(
        fragments.groupBy("anchor")
        .agg(ceil(F.sum("size") / capacity).alias("pieces"))
        .filter("pieces > 1")
    )
    salt = pmod(xxhash64("variant", "start", spark_partition_id()), col("pieces"))
    group_columns = {
        "group": xxhash64("anchor", salt),
        "split": col("pieces").isNotNull(),
    }
    joined = fragments.join(skewed_anchors, "anchor", "left")
    return joined.withColumns(group_columns).drop("anchor", "size", "pieces")


def _find_duplicate_spans(batches: Batches, length: int) -> Iterator[Columns]:
    """Yield spans duplicated within a task, plus the windows of salted groups as ``contested``."""
    for chunk in rechunk_by_key(batches, "group", _SORT_CHUNK_BYTES):
        # Deduplicate fragments before sorting, keeping their occurrence counts.
        encoded = chunk["fragment"].dictionary_encode()
        codes, fragments = encoded.indices.to_numpy(), Texts.of(encoded.dictionary)
        counts = np.bincount(codes)
        rows_by_fragment = np.argsort(codes, kind="stable")
        row_offsets = arrays.lengths_to_offsets(counts)

        suffixes = build_suffix_array(fragments.data, length)
        is_valid = arrays.valid_window_mask(fragments.offsets, length)
        window_starts = suffixes[is_valid[suffixes]]
        duplicates = _find_adjacent_duplicates(fragments.data, window_starts, length)
        is_duplicate = is_valid & np.repeat(counts > 1, fragments.sizes)
        is_duplicate[window_starts[duplicates]] = is_duplicate[
            window_starts[duplicates + 1]
        ] = True

        runs = fragments.runs(is_duplicate)
        fragment_ids = arrays.offsets_to_row_ids(runs.offsets)
        rows = rows_by_fragment[
            arrays.concat_ranges(row_offsets[fragment_ids], counts[fragment_ids])
        ]
        starts, ends = (
            np.repeat(positions - fragments.offsets[fragment_ids], counts[fragment_ids])
            for positions in (runs.starts, runs.ends + length - 1)
        )
        yield _build_match_columns(chunk, rows, starts, ends, pa.nulls(len(rows)))

        is_salted = chunk["split"].to_numpy(zero_copy_only=False)[
            rows_by_fragment[row_offsets[:-1]]
        ]
        if is_salted.any():
            positions = np.delete(window_starts, duplicates + 1)
            positions = np.sort(
                positions[np.repeat(is_salted, fragments.sizes)[positions]]
            )
            for part in np.array_split(
                positions, 1 + len(positions) * length // _SORT_CHUNK_BYTES
            ):
                fragment_ids = arrays.positions_to_row_ids(fragments.offsets, part)
                starts = part - fragments.offsets[fragment_ids]
                rows = rows_by_fragment[row_offsets[fragment_ids]]
                window_bytes = fragments.excerpts(part, part + length).to_arrow()
                yield _build_match_columns(
                    chunk, rows, starts, starts + length, window_bytes
                )


def _find_adjacent_duplicates(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices ``i`` where windows ``i`` and ``i + 1`` contain the same bytes."""
    words = uint64_windows(data)
    tails = words[starts + (length - 8)]
    candidates = np.flatnonzero(tails[1:] == tails[:-1])
    if not len(candidates):
        return candidates
    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    parts = np.array_split(
        candidates, 1 + len(candidates) * length // _SORT_CHUNK_BYTES
    )
    return np.concatenate(
        [idx[windows[starts[idx]] == windows[starts[idx + 1]]] for idx in parts]
    )


def _build_match_columns(
    chunk: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    windows: pa.Array,
) -> Columns:
    offsets = chunk["start"].to_numpy()[rows]
    keys = {name: chunk[name].take(rows) for name in ("doc", "variant")}
    return keys | {
        "start": offsets + starts,
        "end": offsets + ends,
        "contested": windows,
    }


def _find_cross_group_duplicates(windows: DataFrame) -> DataFrame:
    """Find windows duplicated across salted groups. Each group emits a window at most once."""
    digests = windows.withColumn("contested", unhex(sha2("contested", 256)))
    group_count = count("*").over(Window.partitionBy("contested"))
    return digests.withColumn("groups", group_count).filter("groups > 1").drop("groups")


def _remove_byte_spans(texts: Texts, duplicate_spans: pa.Array) -> Columns:
    merged_spans, is_removed = spans.merge_with_mask(duplicate_spans, texts.offsets)
    n_removed = arrays.row_sums(is_removed, texts.offsets)
    cleaned = Texts(
        texts.data[~is_removed], arrays.lengths_to_offsets(texts.sizes - n_removed)
    )
    return {
        "n_bytes": texts.sizes,
        "n_removed": n_removed,
        "removed_spans": merged_spans,
        "kept_bytes": cleaned.to_arrow(),
    }
