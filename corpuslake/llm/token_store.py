"""Random-access storage for a corpus of grammar-compressed token ids.

A store is a directory with two Parquet tables, written and committed by Spark:

* ``shards`` has one row per run of consecutive documents: their ids and lengths, and the four
  arrays of a :class:`~corpuslake.llm.grammar.Grammar` as little-endian unsigned integers. Elements
  of ``rules`` and ``sequence`` are ``symbol_bytes`` wide, and the others are four bytes wide.
  ``offset`` is the shard's token offset within its partition.
* ``parts`` has one row per write task: its partition id ``part`` and global token offset
  ``origin``.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, spark_partition_id

from corpuslake.llm import arrays
from corpuslake.llm.grammar import Grammar, compress
from corpuslake.llm.identity import document_keys, text_or_empty
from corpuslake.llm.subwords import ENCODE_CHUNK_BYTES, default_tokenizer, encoder_for
from corpuslake.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from corpuslake.llm.texts import Texts
from corpuslake.llm.workspace import SHUFFLE_CLEANUP_CONF, WIDE_ROW_OPTIONS
from corpuslake.session import overriding
from corpuslake.sources.filesystem import join, escape_glob
from corpuslake.sources.literals import create_literal_df

_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "symbol_bytes int, terminals binary, rules binary, rule_lengths binary, sequence binary"
)
_PARTITION_SCHEMA = "part int, origin bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    shard_tokens: int = 1 << 19,
) -> int:
    """Tokenize all documents into a new store in ascending id order, and return the token count.

    Every row is written and terminated with ``end_id``; a null or empty text has only that token.
    Duplicate rows are adjacent and null ids sort last. Other columns are ignored, and an empty
    table produces an empty store. A document longer than ``shard_tokens`` gets its own shard.
    An existing store is never overwritten.
    """
    spark, keys = docs.sparkSession, document_keys()
    # Salt the sort key so that heavily duplicated rows spread over several range partitions.
    keys["copy"] = spark_partition_id()
    keyed_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *(key.alias(name) for name, key in keys.items()),
    )
    sorted_df = (
        keyed_df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("doc_id", "text")
    )
    compress_partition = partial(
        _compress_shards,
        tokenizer=tokenizer or default_tokenizer(),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    with overriding(spark, SHUFFLE_CLEANUP_CONF):
        shards_df = map_batches(sorted_df, compress_partition, _SHARD_SCHEMA)
        shards_df.write.options(**WIDE_ROW_OPTIONS).parquet(join(path, "shards"))

    sizes = sorted(
        _read_table(spark, path, "shards", _SHARD_SCHEMA)
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    *origins, total = accumulate((size for _, size in sizes), initial=0)
    parts = [(part, origin) for (part, _), origin in zip(sizes, origins, strict=True)]
    create_literal_df(spark, parts, _PARTITION_SCHEMA).coalesce(1).write.parquet(
        join(path, "parts")
    )
    return total


def read_tokens(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents that overlap the token range ``[start, stop)``.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32 values).
    Partitions outside the range are not read, and other documents in a shard are not decompressed.
    """
    parts = sorted(_read_table(spark, path, "parts", _PARTITION_SCHEMA).collect())
    first_part = max((part for part, origin in parts if origin <= start), default=0)
    last_part = max((part for part, origin in parts if origin < stop), default=-1)
    shards_df = _read_table(spark, path, "shards", _SHARD_SCHEMA).filter(
        col("part").between(first_part, last_part)
    )
    joined_df = shards_df.join(
        broadcast(create_literal_df(spark, parts, _PARTITION_SCHEMA)), "part"
    )
    shard_start = col("origin") + col("offset")
    in_range_df = joined_df.filter(
        (shard_start < stop) & (shard_start + col("n_tokens") > start)
    )
    return map_batches(
        in_range_df,
        partial(_decompress_shards, start=start, stop=stop),
        _DOCUMENT_SCHEMA,
    )


def _read_table(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(join(path, name)))


def _compress_shards(
    batches: Batches, tokenizer: str, end_id: int, shard_tokens: int
) -> Iterator[Columns]:
    tokens_written = 0
    for chunk, texts in iter_text_chunks(batches, ENCODE_CHUNK_BYTES):
        ids, offsets = encoder_for(tokenizer).encode(texts, end_id)
        lengths = np.diff(offsets)
        for row_slice in arrays.slices_by_size(lengths, shard_tokens):
            shard_ids = ids[offsets[row_slice.start] : offsets[row_slice.stop]]
            shard = {
                "part": TaskContext.get().partitionId(),
                "offset": tokens_written,
                "n_tokens": len(shard_ids),
                "doc_ids": chunk["doc_id"][row_slice].to_pylist(),
                "doc_lengths": lengths[row_slice],
                **_serialize_grammar(compress(shard_ids)),
            }
            yield {name: [value] for name, value in shard.items()}
            tokens_written += len(shard_ids)


def _decompress_shards(batches: Batches, start: int, stop: int) -> Iterator[Columns]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch[row : row + 1].to_pylist()
            shard_start = shard["origin"] + shard["offset"]
            offsets = arrays.lengths_to_offsets(np.array(shard["doc_lengths"]))
            start_doc = max(
                int(arrays.positions_to_row_ids(offsets, start - shard_start)), 0
            )
            stop_doc = int(np.searchsorted(offsets[:-1], stop - shard_start))
            offsets = offsets[start_doc : stop_doc + 1]
            ids = _deserialize_grammar(shard).extract(offsets[0], offsets[-1])
            yield {
                "doc_id": shard["doc_ids"][start_doc:stop_doc],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": Texts(ids.view(np.uint8), 4 * (offsets - offsets[0])).to_arrow(),
            }


def _serialize_grammar(grammar: Grammar) -> dict:
    width = 2 if len(grammar.terminals) + len(grammar.rules) <= 2**16 else 4
    return {
        "symbol_bytes": width,
        "terminals": grammar.terminals.astype("<u4").tobytes(),
        "rules": grammar.rules.astype(f"<u{width}").tobytes(),
        "rule_lengths": grammar.rule_lengths.astype("<u4").tobytes(),
        "sequence": grammar.sequence.astype(f"<u{width}").tobytes(),
    }


def _deserialize_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        terminals=np.frombuffer(shard["terminals"], "<u4"),
        rules=np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        rule_lengths=np.frombuffer(shard["rule_lengths"], "<u4"),
        sequence=np.frombuffer(shard["sequence"], symbol_dtype),
    )
