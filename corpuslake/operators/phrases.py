"""Counting the phrases of a corpus exactly, and finding where some of them occur.

A corpus has about as many phrases as words, and most occur once. An aggregate before the shuffle
therefore merges little, fills its memory and spills. Here phrases travel as packed hashes instead,
to buckets whose number grows with the text so that each is counted in memory.
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from corpuslake.functions import url_domain, words, zero_if_null
from corpuslake.operators.lookups import materialize_lookup

# The code that tasks run travels with them, so executors do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXT_BYTES_PER_TASK = 32 << 20
_BUCKETS_PER_TASK = 8
# A task merges about this many phrases at a time, so a very common one overloads no bucket.
_CHUNK_PHRASES = 1 << 19
# The broadcast Bloom filter has at most 2 ** 20 blocks of 64 bits, however many phrases it holds.
_BLOCK_INDEX_BITS = 20
_BITS_PER_PHRASE = 3


class _PartialCounts(NamedTuple):
    """Parallel arrays: how many ``documents`` of a ``fold`` hold a phrase, and on which ``site``.

    A phrase that is already known to be ``spread`` names any one of its sites.
    """

    phrase_hash: np.ndarray
    site: np.ndarray
    spread: np.ndarray
    fold: np.ndarray
    documents: np.ndarray


_PACKED_DTYPES = dict(
    zip(_PartialCounts._fields, ("<i8", "<i4", "?", "u1", "<i4"), strict=True)
)


def total_text_bytes() -> Column:
    """The aggregate size of the cleaned texts, by which :func:`phrase_counts` divides its work."""
    return zero_if_null(F.sum(octet_length("cleaned_text")))


def with_words(silver: DataFrame) -> DataFrame:
    """Add the ``words`` of each cleaned text."""
    return silver.withColumn("words", words("cleaned_text"))


def word_ngrams(length: int) -> Column:
    """Every run of ``length`` consecutive ``words``, made by zipping shifted copies of them."""
    count = greatest(F.size("words") - length + 1, lit(0))
    return arrays_zip(
        *(F.slice("words", start, count) for start in range(1, length + 1))
    )


def shard_fold(folds: int) -> Column:
    """The fold that a document's shard belongs to, from 0 to ``folds - 1``."""
    return pmod(F.hash("shard"), folds)


def count_phrases(
    silver: DataFrame, total_bytes: int, length: int, min_documents: int, folds: int = 1
) -> DataFrame:
    """The phrases of ``length`` words that at least ``min_documents`` documents hold.

    Each ``phrase_hash`` comes with its ``documents``, their number ``per_fold`` for up to 256
    folds, and whether they are ``spread`` over several sites. ``total_bytes`` is the corpus's
    :func:`text_bytes`; the result does not depend on it.
    """
    cores = silver.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, math.ceil(total_bytes / _TEXT_BYTES_PER_TASK))
    hashes = transform(word_ngrams(length), lambda phrase: xxhash64(phrase))
    documents = with_words(silver).select(
        array_distinct(hashes).alias("hashes"),
        F.hash(url_domain("url")).alias("site"),
        shard_fold(folds).alias("fold"),
    )

    def pack_tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_occurrence_chunks(batches):
            yield _pack_counts(chunk, folds, tasks * _BUCKETS_PER_TASK)

    def count_bucket(bucket: pa.Table) -> pa.Table:
        phrase_hash, _, spread, per_fold = _merge_counts(_unpack_counts(bucket), folds)
        holders = per_fold.sum(axis=1)
        kept = holders >= min_documents
        lists = pa.FixedSizeListArray.from_arrays(per_fold[kept].ravel(), folds)
        return pa.table(
            {
                "phrase_hash": phrase_hash[kept],
                "documents": holders[kept],
                "spread": spread[kept],
                "per_fold": lists.cast(pa.list_(pa.int64())),
            }
        )

    fields = ["bucket bigint", *(f"{name} binary" for name in _PACKED_DTYPES)]
    packed = documents.mapInArrow(pack_tallies, ", ".join(fields))
    schema = (
        "phrase_hash bigint, documents bigint, spread boolean, per_fold array<bigint>"
    )
    return (
        packed.repartition(tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_bucket, schema)
    )


def join_on_phrase_hash(occurrences: DataFrame, wanted: DataFrame) -> DataFrame:
    """The inner join on ``phrase_hash`` of a corpus's many phrases with the ``wanted`` ones.

    If those are too many to broadcast, a Bloom filter of them goes ahead. It loses no match, and
    keeps most other occurrences out of the shuffle of the merge join that follows.
    """
    wanted, is_small = materialize_lookup(wanted)
    if is_small:
        return occurrences.join(broadcast(wanted), "phrase_hash")
    block, bits = _bloom_block_and_mask(col("phrase_hash"))
    bloom = wanted.groupBy(block.alias("_block")).agg(bit_or(bits).alias("_bits"))
    return (
        occurrences.withColumn("_block", block)
        .join(broadcast(bloom), "_block")
        .filter(col("_bits").bitwiseAND(bits) == bits)
        .drop("_block", "_bits")
        .join(wanted.hint("merge"), "phrase_hash")
    )


def _bloom_block_and_mask(phrase_hash: Column) -> tuple[Column, Column]:
    """The block that a hash's high bits choose, and the bits in it that its low ones choose."""
    bits = lit(0)
    for number in range(_BITS_PER_PHRASE):
        position = shiftright(phrase_hash, 6 * number).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), position)
        )
    return shiftrightunsigned(phrase_hash, 64 - _BLOCK_INDEX_BITS), bits


def _pack_counts(chunk: _PartialCounts, folds: int, buckets: int) -> pa.RecordBatch:
    """A chunk's merged tallies in one row for each bucket, which is a range of hashes."""
    *per_phrase, per_fold = _merge_counts(chunk, folds)
    phrase, fold = np.nonzero(per_fold)
    tallies = _PartialCounts(
        *(values[phrase] for values in per_phrase), fold, per_fold[phrase, fold]
    )
    bucket = (tallies.phrase_hash >> 32) * buckets >> 32
    starts = np.flatnonzero(_group_start_mask(bucket))
    packed = {
        name: _to_binary_array(getattr(tallies, name).astype(kind), starts)
        for name, kind in _PACKED_DTYPES.items()
    }
    return pa.record_batch({"bucket": bucket[starts]} | packed)


def _iter_occurrence_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_PartialCounts]:
    """A tally of one for each phrase of each document, in chunks of bounded size."""
    held, count, step = [], 0, _CHUNK_PHRASES // 4
    for batch in batches:
        sizes = batch["hashes"].value_lengths().fill_null(0).to_numpy()
        hashes = batch["hashes"].flatten().to_numpy()
        site, fold = (
            np.repeat(batch[name].to_numpy(), sizes) for name in ("site", "fold")
        )
        for start in range(0, len(hashes), step):
            part = slice(start, start + step)
            size = min(step, len(hashes) - start)
            spread = np.zeros(size, bool)
            documents = np.ones(size, np.int32)
            held.append(
                _PartialCounts(hashes[part], site[part], spread, fold[part], documents)
            )
            count += size
            if count >= _CHUNK_PHRASES:
                yield _PartialCounts(*map(np.concatenate, zip(*held, strict=True)))
                held, count = [], 0
    if count:
        yield _PartialCounts(*map(np.concatenate, zip(*held, strict=True)))


def _merge_counts(tallies: _PartialCounts, folds: int) -> tuple[np.ndarray, ...]:
    """The distinct hashes in ascending order, each with a site, its spread and its fold counts."""
    order = np.argsort(tallies.phrase_hash)
    hashes, sites, was_spread, fold, documents = (values[order] for values in tallies)
    heads = _group_start_mask(hashes)
    phrase, site = np.cumsum(heads) - 1, sites[heads]
    spread = np.zeros(len(site), bool)
    spread[phrase[was_spread | (sites != site[phrase])]] = True
    per_fold = np.zeros(len(site) * folds, np.int64)
    np.add.at(per_fold, phrase * folds + fold, documents.astype(np.int64))
    return hashes[heads], site, spread, per_fold.reshape(-1, folds)


def _group_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_counts(bucket: pa.Table) -> _PartialCounts:
    return _PartialCounts._make(
        np.frombuffer(b"".join(bucket[name].to_pylist()), kind)
        for name, kind in _PACKED_DTYPES.items()
    )
