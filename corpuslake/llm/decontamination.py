"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

Documents are never shuffled. Each task splits its rows into shards, indexes each shard's words,
runs a backward search for all benchmark phrases, locates the matches and merges them into spans.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from corpuslake.llm import arrays, spans
from corpuslake.llm.fm_index import FMIndex
from corpuslake.llm.identity import text_or_empty
from corpuslake.llm.tasks import (
    Columns,
    apply_text_udf,
    string_column,
    unique_column_name,
    with_text_columns,
)
from corpuslake.llm.texts import Texts, Tokens, between
from corpuslake.sources.scratch import materialize

_HIT_SCHEMA = f"n_words bigint, n_hit bigint, hit_spans {spans.SPANS_TYPE}, item_ids array<string>"

_DOCUMENT_END, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds and search batch sizes.

    A phrase is an n-gram of ``window`` words from a benchmark item, or the whole item if shorter. A
    document is contaminated if phrases cover at least ``1 / one_in`` of its words. The benchmark is
    measured and broadcast in blocks of about ``block_bytes``, with one pass over the documents per
    block. Each index covers about ``shard_bytes`` of text. Neither size affects the result.
    """

    window: int = 13
    one_in: int = 20
    block_bytes: int = 8 << 20
    shard_bytes: int = 2 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Annotate each document with the spans that match a phrase in ``benchmark(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Adds ``n_words``, ``n_hit``, ``hit_spans`` (word offsets), ``item_ids`` (distinct, sorted as
    strings; a null id becomes the empty string) and ``contaminated``. Null and empty texts in
    either input have no words, and an empty benchmark matches nothing. Each row is evaluated on its
    text alone, so ids and duplicate rows have no effect. Extra columns and empty tables follow the
    conventions of this package.
    """
    hits_col = unique_column_name(docs, "hits")
    annotated = _with_hits(docs, benchmark, rule, hits_col)
    fields = annotated.schema[hits_col].dataType.names
    return annotated.withColumns({name: col(hits_col)[name] for name in fields}).drop(
        hits_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, leaving the rest unchanged."""
    hits_col = unique_column_name(docs, "hits")
    return (
        _with_hits(docs, benchmark, rule, hits_col)
        .filter(~col(hits_col)["contaminated"])
        .drop(hits_col)
    )


def remove_contaminated_spans(annotated: DataFrame) -> DataFrame:
    """Add ``kept_text``, the text without its hit spans, to a :func:`find_contamination` result."""
    return with_text_columns(
        annotated, _remove_hit_spans, "kept_text string", "hit_spans"
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, hits_col: str
):
    item_id = coalesce(string_column("item_id"), lit(""))
    items = benchmark.select(item_id.alias("item_id"), text_or_empty().alias("text"))
    total_bytes = items.agg(F.sum(octet_length(concat("item_id", "text")))).first()[0]
    n_blocks = max(1, math.ceil((total_bytes or 0) / rule.block_bytes))

    hits = col(hits_col)
    previous_hits = lit(None).cast(spans.SPANS_TYPE), lit(None).cast("array<string>")
    for block in range(n_blocks):
        if block:
            docs = materialize(docs)
            previous_hits = (hits["hit_spans"], hits["item_ids"])
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        phrases = _PhraseIndex.of(block_items.distinct().toArrow(), rule.window)
        search = partial(
            _search_shard, shared=docs.sparkSession.sparkContext.broadcast(phrases)
        )
        updated_hits = apply_text_udf(
            docs.sparkSession,
            search,
            _HIT_SCHEMA,
            *previous_hits,
            chunk_bytes=rule.shard_bytes,
        )
        docs = docs.withColumn(hits_col, updated_hits)
    is_contaminated = (hits["n_hit"] > 0) & (
        rule.one_in * hits["n_hit"] >= hits["n_words"]
    )
    return docs.withColumn(hits_col, hits.withField("contaminated", is_contaminated))


def _words(texts: Texts) -> Tokens:
    lowered = texts.lowered()
    data = lowered.data
    return lowered.runs(
        between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    )


@dataclass(frozen=True)
class _PhraseIndex:
    """Distinct phrases as rows of ``vocabulary`` indices (padded with -1), and their items."""

    vocabulary: pa.Array
    words: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: list[str]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Self:
        words = _words(Texts.of(items["text"].combine_chunks()))
        word_ids, vocabulary = words.numbered()
        counts = np.maximum(words.counts - window + 1, words.counts > 0)
        item_rows = np.repeat(np.arange(len(counts)), counts)
        positions = arrays.concat_ranges(words.offsets[:-1], counts)[
            :, None
        ] + np.arange(window)
        in_bounds = positions < words.offsets[item_rows + 1, None]
        encoded = np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)
        phrases, phrase_ids = np.unique(encoded, axis=0, return_inverse=True)
        phrase_items = np.unique(np.column_stack([phrase_ids, item_rows]), axis=0)
        offsets = arrays.run_offsets(phrase_items[:, 0])
        return cls(
            vocabulary,
            phrases,
            offsets,
            phrase_items[:, 1],
            items["item_id"].to_pylist(),
        )

    def ids_of(self, phrase_id: int) -> list[str]:
        """Return the ids of the benchmark items that contain a phrase."""
        start, stop = self.item_offsets[phrase_id : phrase_id + 2]
        return [self.item_ids[item] for item in self.items[start:stop]]


def _search_shard(
    texts: Texts, previous_spans: pa.Array, previous_ids: pa.Array, shared: Broadcast
) -> Columns:
    phrases, words = shared.value, _words(texts)
    word_ids, vocabulary = words.numbered()
    index = FMIndex(np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END))

    # Encode phrases with the shard's vocabulary; those with out-of-vocabulary words cannot match.
    vocab_ids = pc.index_in(phrases.vocabulary, value_set=vocabulary)
    symbols = np.append(
        pc.add(vocab_ids, _FIRST_WORD).fill_null(-1).to_numpy(), 0
    ).astype(np.int32)
    encoded = symbols[phrases.words]
    candidates = np.flatnonzero((encoded >= 0).all(axis=1))
    first_rows, counts = index.search(encoded[candidates])
    positions = index.locate(arrays.concat_ranges(first_rows, counts))

    doc_offsets = words.offsets + np.arange(len(texts) + 1)
    rows = arrays.positions_to_row_ids(doc_offsets, positions)
    starts = positions - doc_offsets[rows]
    new_spans = (
        rows,
        starts,
        starts + np.repeat((encoded[candidates] > 0).sum(axis=1), counts),
    )
    all_spans = zip(new_spans, spans.from_arrow(previous_spans), strict=True)
    hit_rows, starts, ends = arrays.merge_spans(*map(np.concatenate, all_spans))

    item_ids = [set(ids or ()) for ids in previous_ids.to_pylist()]
    for match in np.unique(np.repeat(candidates, counts) * len(texts) + rows).tolist():
        phrase_id, row = divmod(match, len(texts))
        item_ids[row].update(phrases.ids_of(phrase_id))
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(hit_rows, ends - starts, len(texts)).astype(np.int64),
        "hit_spans": spans.to_arrow(hit_rows, starts, ends, len(texts)),
        "item_ids": [sorted(ids) for ids in item_ids],
    }


def _remove_hit_spans(texts: Texts, hit_spans: pa.Array) -> Columns:
    words = _words(texts)
    rows, starts, ends = spans.from_arrow(hit_spans)
    first_words = words.offsets[rows] + starts
    last_words = words.offsets[rows] + ends - 1
    keep_mask = ~arrays.span_mask(
        len(texts.data), words.starts[first_words], words.ends[last_words]
    )
    cleaned = Texts(
        texts.data[keep_mask],
        arrays.lengths_to_offsets(arrays.row_sums(keep_mask, texts.offsets)),
    )
    return {"kept_text": cleaned.to_arrow().view(pa.large_string())}
