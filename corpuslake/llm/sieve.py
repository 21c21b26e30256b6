"""Find duplicate hashes in a corpus.

Most text is unique, so deduplication shuffles compact hashes first and then shuffles only the text
that has a duplicate hash.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from corpuslake.llm.arrays import flatten_list_array, mix64, run_start_mask, salt_hashes
from corpuslake.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from corpuslake.llm.texts import Texts

# Returns the hashes of a chunk of texts and the row index of each hash, in ascending row order.
Hasher = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

_HASH_BUFFER_SIZE = 1 << 20


def find_duplicate_hashes(texts: DataFrame, owner: str, hasher: Hasher) -> DataFrame:
    """Return ``hash`` and the ``owner`` column for each hash repeated within or across texts.

    Each task flags its local duplicates map-side. It emits one unsalted representative per hash to
    match against other tasks and salts the rest, so a hot hash does not cause skew. A retried task
    must receive its rows in the same order, as it does when reading a table or a checkpoint.
    """
    combiner = partial(_combine_hashes, owner=owner, hasher=hasher)
    schema = f"hash bigint, {owner} bigint, lane bigint, settled boolean"
    hashes = map_batches(texts.select(owner, "text"), combiner, schema)
    has_match = F.count("*").over(Window.partitionBy("hash", "lane")) > 1
    return (
        hashes.withColumn("met", has_match)
        .filter("met OR settled")
        .select("hash", owner)
    )


def with_duplicate_hashes(texts: DataFrame, hasher: Hasher) -> DataFrame:
    """Return the keyed texts that have duplicate hashes, with those hashes in ``recurring``."""
    duplicates = find_duplicate_hashes(texts, "variant", hasher)
    hashes_by_variant = duplicates.groupBy("variant").agg(
        collect_set("hash").alias("recurring")
    )
    return texts.join(hashes_by_variant.hint("merge"), "variant")


def is_duplicate_hash(
    hashes: np.ndarray, row_ids: np.ndarray, duplicates: pa.Array
) -> np.ndarray:
    """Return whether each hash is in its row's ``duplicates`` list."""
    duplicate_hashes, duplicate_row_ids = flatten_list_array(duplicates)
    sorted_keys = np.sort(
        salt_hashes(duplicate_hashes.to_numpy().view(np.uint64), duplicate_row_ids)
    )
    lookup_keys = salt_hashes(hashes, row_ids)
    return (
        sorted_keys.take(np.searchsorted(sorted_keys, lookup_keys), mode="clip")
        == lookup_keys
    )


def _combine_hashes(batches: Batches, owner: str, hasher: Hasher) -> Iterator[Columns]:
    for hashes, owners in _buffer_hashes(batches, owner, hasher):
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        is_representative = run_start_mask(hashes)
        is_local_duplicate = ~(is_representative & np.roll(is_representative, -1))
        distinct_mask = run_start_mask(hashes, owners)
        salts = mix64(salt_hashes(owners.view(np.uint64), order)) >> 40
        yield {
            "hash": hashes[distinct_mask].view(np.int64),
            owner: owners[distinct_mask],
            "lane": np.where(is_representative, 0, salts.view(np.int64))[distinct_mask],
            "settled": is_local_duplicate[distinct_mask],
        }


def _buffer_hashes(
    batches: Batches, owner: str, hasher: Hasher
) -> Iterator[tuple[np.ndarray, ...]]:
    buffer, count = [], 0
    for chunk, texts in iter_text_chunks(batches):
        hashes, row_ids = hasher(texts)
        buffer.append((hashes, chunk[owner].to_numpy()[row_ids]))
        count += len(hashes)
        if count >= _HASH_BUFFER_SIZE:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
