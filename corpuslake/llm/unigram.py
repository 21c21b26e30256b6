"""A word unigram model with add-one smoothing, used as the baseline for language-model scores.

The vocabulary grows with the corpus, so it is kept as a distributed table. A bounded number of the
most frequent words is broadcast, and only the remaining words are looked up with a join. This
avoids most of the shuffle and prevents skew from frequent words. Words are keyed by 64-bit hash.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, length, lit, log10

from corpuslake.llm import arrays
from corpuslake.llm.identity import left_join_results, document_keys, select_keyed_texts
from corpuslake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_text_chunks,
    with_text_columns,
)
from corpuslake.llm.texts import Texts
from corpuslake.llm.workspace import Workspace

_PARTIAL_SCORE_SCHEMA = (
    "n_words bigint, n_common bigint, common_logs double, rare array<bigint>"
)
_MAX_BROADCAST_WORDS = 1 << 19
_WORD_BUFFER_SIZE = 3 << 20


def score_by_unigrams(
    docs: DataFrame, train_docs: DataFrame, broadcast_words: int = _MAX_BROADCAST_WORDS
) -> DataFrame:
    """Score documents using the token counts of ``train_docs``.

    Tokens are the ASCII-lowercased words followed by an end token; a null or empty text has only
    the end token. Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score``: the sum of ``log10((count + 1) / (train_tokens + distinct tokens + 1))``, which
    is 0 for an empty training set. Duplicate rows are all counted. ``broadcast_words`` does not
    affect the result. Ids, extra columns and empty tables follow the conventions of this package.
    """
    scores_df = unigram_scores(docs, train_docs, broadcast_words)
    return left_join_results(docs, scores_df.hint("merge"), document_keys())


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, broadcast_words: int = _MAX_BROADCAST_WORDS
) -> DataFrame:
    """Compute the :func:`score_by_unigrams` columns, with one row per ``doc`` and ``variant``."""
    n_end_tokens = train_docs.count()
    with Workspace(docs.sparkSession) as workspace:
        texts = select_keyed_texts(train_docs).select("text")
        partial_counts_df = map_batches(texts, _count_words, "word bigint, n bigint")
        counts_df, totals = workspace.store_with_totals(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")),
            words=F.sum("n"),
            distinct=count("*"),
        )
        sums_df = workspace.keep(
            _sum_log_counts(
                select_keyed_texts(docs), counts_df, broadcast_words, workspace
            )
        )

    train_tokens = (totals["words"] or 0) + n_end_tokens
    log_total = math.log10(train_tokens + totals["distinct"] + (n_end_tokens > 0) + 1)
    n_tokens = col("n_words") + 1
    return sums_df.select(
        "doc",
        "variant",
        n_tokens.alias("n_tokens"),
        (col("known") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("logs") + math.log10(n_end_tokens + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
    )


def _sum_log_counts(
    texts: DataFrame, counts_df: DataFrame, limit: int, workspace: Workspace
) -> DataFrame:
    """Sum log10(count + 1) per document as ``logs``, with ``n_words`` and the ``known`` count."""
    is_common = col("n") >= _min_broadcast_count(counts_df, limit)
    common = counts_df.filter(is_common).toArrow().sort_by("word")
    lookup_table = common["word"].to_numpy(), np.log10(common["n"].to_numpy() + 1)
    look_up = partial(
        _look_up_words, shared=workspace.spark.sparkContext.broadcast(lookup_table)
    )
    keys = ["doc", "variant"]
    scored_df = with_text_columns(texts, look_up, _PARTIAL_SCORE_SCHEMA)
    partial_scores_df = workspace.store(scored_df.drop("text").dropDuplicates(keys))
    rare_scores_df = (
        partial_scores_df.select(*keys, explode("rare").alias("word"))
        .join(counts_df.filter(~is_common), "word")
        .groupBy(keys)
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("rare_logs"))
    )
    n_known = col("n_common") + coalesce("n_rare", lit(0))
    log_sum = col("common_logs") + coalesce("rare_logs", lit(0.0))
    joined_df = partial_scores_df.join(rare_scores_df, keys, "left")
    return joined_df.select(
        *keys, "n_words", n_known.alias("known"), log_sum.alias("logs")
    )


def _min_broadcast_count(counts_df: DataFrame, limit: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most ``limit`` words."""
    total_words = 0
    for n_bits, n_words in sorted(
        counts_df.groupBy(length(F.bin("n"))).count().collect()
    )[::-1]:
        total_words += n_words
        if total_words > limit:
            return 2**n_bits
    return 1


def _count_words(batches: Batches) -> Iterator[Columns]:
    def count_hashes(buffer: list[np.ndarray]) -> Columns:
        hashes = np.concatenate(buffer).view(np.int64)
        hashes.sort()
        bounds = arrays.run_offsets(hashes)
        return {"word": hashes[bounds[:-1]], "n": np.diff(bounds)}

    buffer = []
    for _, texts in iter_text_chunks(batches):
        buffer.append(texts.lowered().words().hashes())
        if sum(map(len, buffer)) >= _WORD_BUFFER_SIZE:
            yield count_hashes(buffer)
            buffer = []
    if buffer:
        yield count_hashes(buffer)


def _look_up_words(texts: Texts, shared: Broadcast) -> Columns:
    vocabulary, vocab_log_counts = shared.value
    words = texts.lowered().words()
    hashes = words.hashes().view(np.int64)
    row_ids = arrays.offsets_to_row_ids(words.offsets)
    encoded = pa.array(hashes).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    log_counts = np.zeros(len(distinct))
    if len(vocabulary):
        indices = np.minimum(np.searchsorted(vocabulary, distinct), len(vocabulary) - 1)
        log_counts = vocab_log_counts[indices] * (vocabulary[indices] == distinct)
    log_counts = log_counts.take(encoded.indices.to_numpy())
    is_rare = log_counts == 0
    return {
        "n_words": words.counts,
        "n_common": arrays.row_sums(~is_rare, words.offsets),
        "common_logs": arrays.row_sums(log_counts, words.offsets, np.float64),
        "rare": arrays.to_list_array(hashes[is_rare], row_ids[is_rare], len(texts)),
    }
