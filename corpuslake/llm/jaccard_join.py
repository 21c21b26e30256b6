"""Exact Jaccard self-join on word shingles, using parity sketches and the pigeonhole principle.

1. Identical texts are deduplicated into one *node*.
2. Sketches of similar sets differ in at most ``slack`` bits, so at least one of any ``slack + 1``
   parts matches. Prefix filtering selects each node's rarest ``slack + 1`` parts per size band,
   which keeps boilerplate out of the join. Nodes that share a selected part form a *bucket*.
3. Each bucket's members are first compared with its most representative member, the *leader*. This
   connects a large cluster of near duplicates with a linear number of comparisons.
4. Members outside the leader's component are compared with the rest of their bucket, in tiles.

A pair is pruned if the Hamming distance between its sketches is too large, and otherwise verified
on its shingle sets. Only pairs already known to be connected are skipped, so components are exact.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    rank,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from corpuslake.llm import arrays
from corpuslake.llm.components import find_connected_components
from corpuslake.llm.identity import left_join_results, document_keys, text_or_empty
from corpuslake.llm.parity_sketch import (
    BAND_MASK,
    SketchScheme,
    fold_sketch,
    shingle_sets,
)
from corpuslake.llm.sieve import find_duplicate_hashes
from corpuslake.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    coalesce_small_table,
    map_batches,
    iter_text_chunks,
    unique_column_name,
    rechunk_by_key,
    with_text_columns,
)
from corpuslake.llm.texts import WORD_PATTERN, Texts
from corpuslake.llm.workspace import Workspace

_PAIR_SCHEMA = "node bigint, other bigint"
_TILE_SIDE = 256


def similarity_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents transitively connected by a Jaccard similarity of at least ``threshold``.

    Each document is a set of ``width``-word shingles, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash.

    Adds ``n_shingles`` and ``component_id``, the minimum id in the component (null only if all ids
    are null). Null, empty and blank texts match nothing and keep their own id. Duplicate rows are
    preserved. Extra columns and empty tables follow the conventions of this package.
    """
    with Workspace(docs.sparkSession) as workspace:
        nodes = _SimilarityJoin(docs, width, threshold, workspace).classes()
        component_ids = nodes.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        labelled_nodes = coalesce_small_table(
            nodes.join(workspace.store(coalesce_small_table(component_ids)), "root")
        )
        components = workspace.keep(
            labelled_nodes.selectExpr("digest", "size AS n_shingles", "component_id")
        )
    labelled_docs = left_join_results(
        docs, components.hint("merge"), {"digest": _digest(text_or_empty())}
    )
    singleton_id = when(col("n_shingles") == 0, col("doc_id").cast("bigint"))
    return labelled_docs.withColumn(
        "component_id", singleton_id.otherwise(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first document in each :func:`similarity_classes` component, columns unchanged.

    Rows with the same id and text are deduplicated. Documents without words are singletons.
    """
    keys = {
        unique_column_name(docs, name): key for name, key in document_keys().items()
    }
    keep_col = unique_column_name(docs, "chosen")
    with Workspace(docs.sparkSession) as workspace:
        nodes = _SimilarityJoin(docs, width, threshold, workspace).classes()
        min_key = F.min(struct("doc", "variant")).alias("first")
        canonical_keys = workspace.keep(
            nodes.groupBy("root").agg(min_key).select("first.*", lit(True))
        )
    distinct_docs = docs.withColumns(keys).dropDuplicates(list(keys))
    flagged_docs = distinct_docs.join(
        canonical_keys.toDF(*keys, keep_col).hint("merge"), list(keys), "left"
    )
    return flagged_docs.filter(
        col(keep_col) | ~text_or_empty().rlike(WORD_PATTERN)
    ).drop(*keys, keep_col)


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id``, ``other_id`` and ``similarity``.

    Each text is identified by its minimum document id. Unlike :func:`similarity_classes`, the
    output grows quadratically with the size of a near-duplicate cluster.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(docs, width, threshold, workspace)
        singletons = join.members.withColumns(
            {"root": col("node"), "outsider": lit(True)}
        )
        doc_ids = join.nodes.select("node", "first_id")
        edges = join.verified(join.tiled_pairs(singletons))
        edges_with_ids = edges.join(doc_ids, "node").join(
            doc_ids.toDF("other", "second_id"), "other"
        )
        sorted_ids = array_sort(array("first_id", "second_id"))
        id_columns = sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")
        return workspace.keep(edges_with_ids.select(*id_columns, "similarity"))


class _SimilarityJoin:
    """Intermediate tables for one self-join: nodes, bucket memberships and candidate nodes.

    Aggregates are materialized before being joined back; otherwise Spark cannot split skewed keys.
    """

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, workspace: Workspace
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        self.work = workspace
        self.scheme = SketchScheme(width, Fraction(threshold).limit_denominator(10**6))
        self.nodes = workspace.store(self._distinct_texts(docs))
        shared_parts = workspace.store(
            find_duplicate_hashes(self.nodes, "node", self.scheme.signatures)
        )
        self.members = self._store(self._rarest_parts(shared_parts))
        contents = self.nodes.select("node", "size", "sketch", "text")
        # Force a sort-merge join: Spark badly underestimates members from its compressed size.
        self.candidates = workspace.store(
            contents.join(self.members.hint("merge"), "node", "left_semi")
        )

    def classes(self) -> DataFrame:
        """Return each node with its component ``root``, without the text and sketch columns."""
        leader = min_by("node", struct("novelty", "node")).alias("other")
        leaders = self._store(self.members.groupBy("bucket").agg(leader))
        leader_pairs = self.members.join(leaders, "bucket").filter("node != other")
        edges = self._store(self.verified(leader_pairs).select("node", "other"))
        roots = find_connected_components(edges, self.work)

        leader_roots = _with_roots(leaders.toDF("bucket", "node"), roots).selectExpr(
            "bucket", "root AS led"
        )
        members = _with_roots(self.members, roots).join(leader_roots, "bucket")
        flagged_members = self._store(
            members.withColumn("outsider", col("root") != col("led"))
        )
        extra_edges = self.verified(self.tiled_pairs(flagged_members)).select(
            "node", "other"
        )
        edges, totals = self.work.store_with_totals(extra_edges, links=count("*"))
        if totals["links"]:
            roots = find_connected_components(roots.union(edges), self.work)
        return _with_roots(self.nodes.drop("text", "sketch"), roots)

    def tiled_pairs(self, members: DataFrame) -> DataFrame:
        """Pair each ``outsider`` row with its bucket's members, pruning by sketch distance."""
        grids = members.groupBy("bucket").agg(
            ceil(count_if("outsider") / _TILE_SIDE).alias("rows"),
            ceil(count("*") / _TILE_SIDE).alias("columns"),
        )
        with_grids = members.join(self._store(grids.filter("rows > 0")), "bucket")
        with_sketches = with_grids.join(self.candidates.drop("text"), "node")

        def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
            tile_id = xxhash64("bucket", row, column)
            return struct(tile_id.alias("tile"), lit(is_probe).alias("probes"))

        node_row, node_column = (
            pmod(xxhash64("node"), dim) + 1 for dim in ("rows", "columns")
        )
        probe_tiles = transform(
            sequence(lit(1), "columns"), lambda i: make_tile(node_row, i, True)
        )
        build_tiles = transform(
            sequence(lit(1), "rows"), lambda i: make_tile(i, node_column, False)
        )
        assignments = when(col("outsider"), concat(probe_tiles, build_tiles)).otherwise(
            build_tiles
        )
        tiles = with_sketches.select(
            inline(assignments), "node", "root", "outsider", "size", "sketch"
        )
        partitioned = coalesce_small_table(
            tiles.repartition("tile").sortWithinPartitions("tile")
        )
        return map_batches(
            partitioned, partial(_compare_sketches, scheme=self.scheme), _PAIR_SCHEMA
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return distinct ``node``, ``other`` pairs meeting the threshold, with ``similarity``."""
        others = self.candidates.toDF(
            "other", "other_size", "other_sketch", "other_text"
        )
        with_left_side = (
            pairs.select("node", "other").distinct().join(self.candidates, "node")
        )
        with_both_sides = coalesce_small_table(with_left_side.join(others, "other"))
        verify = partial(_verify_pairs, scheme=self.scheme)
        return map_batches(
            with_both_sides, verify, f"{_PAIR_SCHEMA}, similarity double"
        )

    def _store(self, small: DataFrame) -> DataFrame:
        return self.work.store(coalesce_small_table(small))

    def _distinct_texts(self, docs: DataFrame) -> DataFrame:
        first_id = F.min(col("doc_id").cast("bigint")).alias("doc_id")
        texts = docs.groupBy(text_or_empty().alias("text")).agg(first_id)
        id_columns = {
            "node": monotonically_increasing_id(),
            "digest": _digest(col("text")),
        }
        keyed_texts = texts.withColumns(document_keys() | id_columns).withColumnRenamed(
            "doc_id", "first_id"
        )
        sketch = partial(_sketch_texts, scheme=self.scheme)
        return with_text_columns(keyed_texts, sketch, "size bigint, sketch binary")

    def _rarest_parts(self, shared_parts: DataFrame) -> DataFrame:
        """Return ``bucket``, ``node`` and ``novelty``, the fraction of parts unique to the node.

        Unique parts are absent from ``shared_parts`` but, being the rarest, count towards a node's
        prefix first. Parts shared by the same set of nodes map to a single bucket.
        """
        part_stats = shared_parts.groupBy("hash").agg(
            count("*").alias("holders"), bit_xor(xxhash64("node")).alias("bucket")
        )
        band = col("hash").bitwiseAND(BAND_MASK).cast("int").alias("band")
        node_parts = (
            shared_parts.join(self._store(part_stats), "hash")
            .select("node", band, "holders", "bucket")
            .join(self.nodes.select("node", "size"), "node")
        )
        band_window = Window.partitionBy("node", "band")
        n_parts = lit(self.scheme.band_parts)[col("band")]
        n_unique = n_parts - count("*").over(band_window)
        rarity_rank = (
            n_unique + rank().over(band_window.orderBy("holders", "bucket")) - 1
        )
        capped_size = least("size", lit(self.scheme.band_limits)[col("band")])
        numerator, denominator = self.scheme.threshold.as_integer_ratio()
        in_prefix = rarity_rank * numerator <= capped_size * (denominator - numerator)
        ranked = node_parts.withColumns(
            {"offered": in_prefix, "novelty": n_unique / n_parts}
        )
        novelty = F.min("novelty").alias("novelty")
        return ranked.filter("offered").groupBy("bucket", "node").agg(novelty)


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _sketch_texts(texts: Texts, scheme: SketchScheme) -> Columns:
    shingles, offsets = shingle_sets(texts, scheme.width)
    return {
        "size": np.diff(offsets),
        "sketch": scheme.sketches(shingles, offsets).to_arrow(),
    }


def _compare_sketches(batches: Batches, scheme: SketchScheme) -> Iterator[Columns]:
    for chunk in rechunk_by_key(batches, "tile", CHUNK_BYTES):
        tile_ids, is_probe, nodes, roots, is_outsider, sizes, sketches = (
            column.to_numpy(zero_copy_only=False) for column in chunk.columns
        )
        candidate_pairs = []
        for start, stop in pairwise(arrays.run_offsets(tile_ids)):
            tile = slice(start, stop)
            min_length = min(map(len, sketches[tile]))
            bits = np.array(
                [fold_sketch(sketch, min_length) for sketch in sketches[tile]]
            )
            for probe in start + np.flatnonzero(is_probe[tile]):
                distances = np.bitwise_count(bits ^ bits[probe - start]).sum(
                    1, dtype=np.int64
                )
                within_bound = scheme.allows(distances, sizes[tile], sizes[probe])
                # When two nodes probe each other, emit the pair only from the larger node id.
                should_emit = ~is_probe[tile] & ~(
                    is_outsider[tile] & (nodes[tile] > nodes[probe])
                )
                matches = nodes[tile][
                    within_bound & should_emit & (roots[tile] != roots[probe])
                ]
                candidate_pairs.append((np.full(len(matches), nodes[probe]), matches))
        if candidate_pairs:
            left, right = map(np.concatenate, zip(*candidate_pairs, strict=True))
            yield {"node": left, "other": right}


def _verify_pairs(batches: Batches, scheme: SketchScheme) -> Iterator[Columns]:
    for chunk, _ in iter_text_chunks(batches):
        sketch_pairs = zip(
            chunk["sketch"].to_pylist(), chunk["other_sketch"].to_pylist(), strict=True
        )
        distances = np.array(
            [_hamming_distance(*pair) for pair in sketch_pairs], np.int64
        )
        sizes = chunk["size"].to_numpy(), chunk["other_size"].to_numpy()
        pairs = chunk.filter(scheme.allows(distances, *sizes))
        if not len(pairs):
            continue
        left, right = (
            _to_shingle_sets(Texts.of(pairs[name]), scheme)
            for name in ("text", "other_text")
        )
        set_pairs = zip(left, right, strict=True)
        intersection_size = np.array(
            [len(np.intersect1d(*sets, assume_unique=True)) for sets in set_pairs]
        )
        size = pairs["size"].to_numpy()
        other_size = pairs["other_size"].to_numpy()
        union_size = size + other_size - intersection_size
        is_similar = scheme.allows(union_size - intersection_size, size, other_size)
        yield {
            "node": pairs["node"].filter(is_similar),
            "other": pairs["other"].filter(is_similar),
            "similarity": (intersection_size / union_size)[is_similar],
        }


def _hamming_distance(sketch: bytes, other: bytes) -> int:
    size = min(len(sketch), len(other))
    return int(
        np.bitwise_count(fold_sketch(sketch, size) ^ fold_sketch(other, size)).sum()
    )


def _to_shingle_sets(texts: Texts, scheme: SketchScheme) -> list[np.ndarray]:
    shingles, offsets = shingle_sets(texts, scheme.width)
    return np.split(shingles, offsets[1:-1])
