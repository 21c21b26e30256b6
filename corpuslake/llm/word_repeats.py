"""Word-level substring deduplication using a prefix-partitioned sparse suffix tree.

1. Each window selects an *anchor* word by hash (a minimizer), so equal windows get the same anchor.
   The suffixes that start at anchors are the leaves of the tree. Each leaf stores its context: the
   words covered by the windows that selected it.
2. A leaf whose leading words, its *stem*, are unique cannot descend from a deep internal node, so
   it is pruned before any text is shuffled.
3. Leaves are grouped by prefix. A prefix is extended until its group fits in memory.
4. A task builds each group's subtree. A deep internal node is a right-maximal repeat, and the left
   context of its leaves extends it to a maximal repeat. The first occurrence of each repeated
   window is kept.

Hashes are only used to select and partition the leaves; the tree compares the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sha2,
    spark_partition_id,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from corpuslake.llm import arrays, spans
from corpuslake.llm.identity import left_join_results, document_keys, select_keyed_texts
from corpuslake.llm.sieve import is_duplicate_hash, with_duplicate_hashes
from corpuslake.llm.suffix_tree import Subtree
from corpuslake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_shuffle_partitions,
    iter_text_chunks,
    rechunk_by_key,
    with_text_columns,
)
from corpuslake.llm.texts import Texts, Tokens
from corpuslake.llm.workspace import Workspace
from corpuslake.operators.lookups import broadcast_if_small

_LEAF_SCHEMA = "doc bigint, variant bigint, start int, end int, lead int, stem string, context binary"
_MATCH_SCHEMA = "doc bigint, variant bigint, start int, end int, contested binary"
_RESULT_SCHEMA = f"n_words bigint, n_removed bigint, removed_spans {spans.SPANS_TYPE}, kept_text string"

_SUBTREE_CHUNK_BYTES = 2 << 20
_MIN_GROUP_CAPACITY = 500
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeated_words(
    docs: DataFrame, window: int = 20, group_leaves: int = 30_000
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that has an earlier occurrence.

    Occurrences are ordered by document id, then by start position. Words are split on ASCII
    whitespace and compared without normalization. ``group_leaves`` limits the number of leaves per
    subtree and does not affect the result.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (word offsets) and ``kept_text`` (the
    remaining words, joined by single spaces). Null and empty texts have no words, and nothing is
    removed from texts shorter than a window. Rows with the same id and text count as one document
    and get the same result; otherwise ids, extra columns and empty tables follow the conventions of
    this package.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    shape = _WindowConfig(window, stem=max(1, 2 * window // 5))
    with Workspace(docs.sparkSession) as workspace:
        candidates_df = with_duplicate_hashes(
            select_keyed_texts(docs), partial(_anchor_hashes, shape=shape)
        )
        leaves_df, totals = workspace.store_with_totals(
            map_batches(
                candidates_df, partial(_extract_leaves, shape=shape), _LEAF_SCHEMA
            ),
            leaves=count("context"),
        )
        target_size = totals["leaves"] // (2 * get_shuffle_partitions(workspace.spark))
        capacity = min(group_leaves, max(target_size, _MIN_GROUP_CAPACITY))
        grouped_df = _group_by_prefix(
            leaves_df.filter("stem IS NOT NULL"), shape.stem, capacity
        )
        partitioned_df = (
            grouped_df.drop("stem").repartition("group").sortWithinPartitions("group")
        )
        matches_df = workspace.store(
            map_batches(
                partitioned_df,
                partial(_find_duplicate_spans, shape=shape),
                _MATCH_SCHEMA,
            )
        )

        span_cols = ["doc", "variant", "start", "end"]
        duplicates_df = (
            leaves_df.filter("stem IS NULL")
            .select(span_cols)
            .union(matches_df.filter("contested IS NULL").select(span_cols))
            .union(
                _find_cross_group_duplicates(
                    matches_df.filter("contested IS NOT NULL")
                ).select(span_cols)
            )
        )
        removals_df = workspace.keep(spans.collect_spans_by_document(duplicates_df))
    joined_df = left_join_results(docs, removals_df.hint("merge"), document_keys())
    return with_text_columns(
        joined_df, _remove_word_spans, _RESULT_SCHEMA, "removed_spans"
    )


@dataclass(frozen=True)
class _WindowConfig:
    """Window length and stem length (the minimum from the anchor to the window's end), in words."""

    window: int
    stem: int

    @property
    def longest_lead(self) -> int:
        """The maximum number of words before the anchor in a window."""
        return self.window - self.stem


def _select_anchors(words: Tokens, shape: _WindowConfig) -> tuple[np.ndarray, ...]:
    """Return each anchor's stem hash, row id, word position, and start and end of its windows."""
    hashes = arrays.rolling_hashes(words.hashes(), shape.stem)
    packed_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    window_starts = np.flatnonzero(
        arrays.valid_window_mask(words.offsets, shape.window)
    )
    minimizers = (
        arrays.rolling_min(packed_keys, shape.longest_lead + 1)[window_starts]
        & _POSITION_MASK
    )
    runs = arrays.run_offsets(minimizers)
    anchors = minimizers[runs[:-1]].astype(np.int64)
    starts = window_starts[runs[:-1]]
    ends = window_starts[runs[1:] - 1] + shape.window
    return (
        hashes[anchors],
        arrays.positions_to_row_ids(words.offsets, anchors),
        anchors,
        starts,
        ends,
    )


def _anchor_hashes(texts: Texts, shape: _WindowConfig) -> tuple[np.ndarray, np.ndarray]:
    return _select_anchors(texts.words(), shape)[:2]


def _extract_leaves(batches: Batches, shape: _WindowConfig) -> Iterator[Columns]:
    """Yield leaves with a recurring stem, plus known duplicate spans as rows with a null stem."""
    for chunk, texts in iter_text_chunks(batches):
        normalized = texts.single_spaced()
        words = normalized.words()
        hashes, *locations = _select_anchors(words, shape)
        is_recurring = is_duplicate_hash(hashes, locations[0], chunk["recurring"])
        row_ids, anchors, starts, ends = (values[is_recurring] for values in locations)
        contexts = normalized.excerpts(
            words.starts[starts], words.ends[ends - 1]
        ).to_arrow()
        anchor_offsets = anchors - starts
        starts = starts - words.offsets[row_ids]
        ends = ends - words.offsets[row_ids]

        # Periodic text produces runs of identical leaves; only the first needs to be shuffled.
        context_ids = pc.dictionary_encode(contexts).indices.to_numpy()
        is_first = arrays.run_start_mask(row_ids, context_ids)
        stem_bounds = (
            words.starts[anchors[is_first]],
            words.ends[anchors[is_first] + shape.stem - 1],
        )
        yield _build_span_columns(
            chunk, row_ids[is_first], starts[is_first], ends[is_first]
        ) | {
            "lead": anchor_offsets[is_first],
            "stem": normalized.excerpts(*stem_bounds)
            .to_arrow()
            .view(pa.large_string()),
            "context": contexts.filter(is_first),
        }
        duplicates = arrays.merge_spans(
            row_ids[~is_first], starts[~is_first], ends[~is_first]
        )
        nulls = pa.nulls(len(duplicates[0]))
        yield _build_span_columns(chunk, *duplicates) | {
            "lead": nulls,
            "stem": nulls,
            "context": nulls,
        }


def _build_span_columns(
    chunk: pa.RecordBatch, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    keys = {name: chunk[name].take(row_ids) for name in ("doc", "variant")}
    return keys | {"start": starts, "end": ends}


def _group_by_prefix(
    leaves_df: DataFrame, stem_length: int, capacity: int
) -> DataFrame:
    """Add a ``group`` key from the shortest prefix (1, 2, 4, ... words) that fits ``capacity``.

    If a full stem still has too many leaves, they are salted across several groups and flagged as
    ``split``. Fewer than ``leaf count / capacity`` prefixes of any one length can be oversized.
    """
    lengths = sorted(
        {min(2**step, stem_length) for step in range(stem_length.bit_length() + 1)}
    )
    prefixes = [xxhash64(substring_index("stem", " ", length)) for length in lengths]
    stem_counts_df = leaves_df.groupBy("stem").count()
    oversized_df = broadcast_if_small(
        stem_counts_df.select(explode(array(prefixes)).alias("prefix"), "count")
        .groupBy("prefix")
        .agg(ceil(F.sum("count") / capacity).alias("pieces"))
        .filter("pieces > 1")
    )
    grouped_df = leaves_df.withColumns({"group": lit(0), "pieces": lit(1)})
    for prefix in prefixes:
        group_key = when(col("pieces").isNotNull(), prefix).otherwise(col("group"))
        grouped_df = left_join_results(
            grouped_df.withColumn("group", group_key),
            oversized_df,
            {"prefix": col("group")},
        )
    salt = pmod(xxhash64("variant", "start", spark_partition_id()), col("pieces"))
    salted_cols = {"group": xxhash64("group", salt), "split": col("pieces").isNotNull()}
    return grouped_df.withColumns(salted_cols).drop("pieces")


def _find_duplicate_spans(batches: Batches, shape: _WindowConfig) -> Iterator[Columns]:
    """Yield the duplicate spans within each group.

    For split groups, also yield each window's first occurrence, with its text in ``contested``, for
    deduplication across groups.
    """
    for chunk in rechunk_by_key(batches, "group", _SUBTREE_CHUNK_BYTES):
        leaves = chunk.sort_by(
            [(name, "ascending") for name in ("doc", "variant", "start")]
        )
        doc, variant, start, end, lead = (
            leaves[name].to_numpy()
            for name in ("doc", "variant", "start", "end", "lead")
        )
        rank = np.cumsum(arrays.run_start_mask(doc, variant, start))
        is_split = leaves["split"].to_numpy(zero_copy_only=False)

        # Leaves with the same context share a path, so build the tree on the distinct contexts.
        encoded = leaves["context"].dictionary_encode()
        context_ids = encoded.indices.to_numpy()
        contexts = Texts.of(encoded.dictionary)
        words = contexts.words()
        anchors = np.zeros(len(contexts), np.int64)
        anchors[context_ids] = words.offsets[context_ids] + lead
        right_tree, left_tree = _build_subtrees(words, anchors, shape)

        duplicate_spans = []
        for n_before in range(shape.longest_lead + 1):
            nodes = right_tree.ancestors(shape.window - n_before) * len(contexts)
            nodes += left_tree.ancestors(n_before)
            window_starts = start + lead - n_before
            members = np.flatnonzero(
                (window_starts >= start) & (window_starts + shape.window <= end)
            )
            nodes, order = arrays.sort_with_indices(nodes[context_ids[members]])
            members = members[order]
            runs = arrays.run_offsets(nodes)
            earliest = members[runs[:-1]]
            duplicates = members[
                rank[members] > np.repeat(rank[earliest], np.diff(runs))
            ]
            duplicate_spans.append(
                (
                    duplicates,
                    window_starts[duplicates],
                    window_starts[duplicates] + shape.window,
                )
            )

            candidates = earliest[is_split[earliest]]
            positions = anchors[context_ids[candidates]] - n_before
            windows = contexts.excerpts(
                words.starts[positions], words.ends[positions + shape.window - 1]
            )
            bounds = window_starts[candidates], window_starts[candidates] + shape.window
            yield _build_span_columns(leaves, candidates, *bounds) | {
                "contested": windows.to_arrow()
            }
        merged = arrays.merge_spans(
            *map(np.concatenate, zip(*duplicate_spans, strict=True))
        )
        yield _build_span_columns(leaves, *merged) | {
            "contested": pa.nulls(len(merged[0]))
        }


def _build_subtrees(
    words: Tokens, anchors: np.ndarray, shape: _WindowConfig
) -> tuple[Subtree, Subtree]:
    """Build subtrees for the suffixes at the anchors and for their reversed left contexts."""
    symbols = words.numbered()[0] + 1

    def build_subtree(relative_offsets: np.ndarray) -> Subtree:
        positions = anchors[:, None] + relative_offsets
        in_bounds = (positions >= words.offsets[:-1, None]) & (
            positions < words.offsets[1:, None]
        )
        return Subtree(symbols.take(positions, mode="clip") * in_bounds)

    return build_subtree(np.arange(shape.window)), build_subtree(
        -1 - np.arange(shape.longest_lead)
    )


def _find_cross_group_duplicates(candidates_df: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window across the groups of a split stem.

    Each group contributes a given window at most once.
    """
    hashed_df = candidates_df.withColumn("contested", unhex(sha2("contested", 256)))
    window_spec = Window.partitionBy("contested").orderBy("doc", "variant", "start")
    return hashed_df.withColumn("rank", F.rank().over(window_spec)).filter("rank > 1")


def _remove_word_spans(texts: Texts, duplicate_spans: pa.Array) -> Columns:
    words = texts.words()
    merged, is_removed = spans.merge_with_mask(duplicate_spans, words.offsets)
    return {
        "n_words": words.counts,
        "n_removed": arrays.row_sums(is_removed, words.offsets),
        "removed_spans": merged,
        "kept_text": words.joined(~is_removed).to_arrow().view(pa.large_string()),
    }
