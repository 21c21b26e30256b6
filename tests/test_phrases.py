"""Tests for phrase counting and matching. All text is synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from corpuslake.operators.phrases import join_on_phrase_hash, count_phrases, shard_fold
from corpuslake.sources.literals import create_literal_df
from tests.comparison import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def corpus(spark):
    rng = random.Random(1)
    vocabulary = ["a", "ab", "b", "c1", "é", "z", "語"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(200)]
    urls = ["http://one.test"] * 6 + ["http://two.test", None]
    rows = [
        (rng.choice([None, *"pqrstuvw"]), rng.choice(urls), text)
        for text in [None, "a a a a a a", *texts]
    ]
    return create_literal_df(
        spark, rows + rows[:20], "shard string, url string, cleaned_text string"
    )


def extract_trigrams(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").split()
    return set(zip(words, words[1:], words[2:], strict=False))


def compute_phrase_hashes(spark, phrases) -> dict[tuple[str, ...], int]:
    df = create_literal_df(spark, list(phrases), "a string, b string, c string")
    return {
        row[:3]: row[3]
        for row in collect_sorted_rows(df.withColumn("hash", xxhash64(*"abc")))
    }


@pytest.mark.parametrize(("total_bytes", "least"), [(0, 1), (10**9, 3)])
def test_phrase_counts_match_python_regardless_of_partitioning(
    spark, corpus, total_bytes, least
):
    docs_by_phrase = defaultdict(list)
    for url, text, fold in corpus.select(
        "url", "cleaned_text", shard_fold(5)
    ).collect():
        for phrase in extract_trigrams(text):
            docs_by_phrase[phrase].append((url, fold))
    hashes = compute_phrase_hashes(spark, docs_by_phrase)
    expected = []
    for phrase, docs in docs_by_phrase.items():
        url_counts, fold_counts = map(Counter, zip(*docs, strict=True))
        expected.append(
            (
                hashes[phrase],
                len(docs),
                len(url_counts) > 1,
                [fold_counts[n] for n in range(5)],
            )
        )
    counts_df = count_phrases(corpus.repartition(3), total_bytes, 3, least, 5)
    frequent_rows = [row for row in expected if row[1] >= least]
    assert sorted(map(tuple, counts_df.collect())) == sorted(frequent_rows)


def test_common_phrase_count_is_aggregated_across_chunks_within_a_task(spark):
    silver_df = spark.range(60_000, numPartitions=1).selectExpr(
        "'s' AS shard",
        "if(id = 59999, 'http://two.test', 'http://one.test') AS url",
        "concat('same ', array_join(sequence(20 * id, 20 * id + 19), ' ')) AS cleaned_text",
    )
    assert_rows_equal(
        count_phrases(silver_df, 0, 1, 2).select("documents", "spread"),
        [(60_000, True)],
    )


def test_phrase_join_is_exact_when_lookup_is_too_large_to_broadcast(spark, as_if_large):
    # Hashes that differ only in their middle bits collide in the Bloom filter.
    rng = random.Random(2)
    hashes = [-(2**63), 2**63 - 1, -1, *(n << 20 for n in range(100))]
    hashes += [rng.randrange(-(2**63), 2**63) for _ in range(2000)]
    lookup_hashes = hashes[:3] + hashes[3::2]
    occurrences_df, lookup_df = (
        create_literal_df(spark, list(zip(values)), "phrase_hash bigint")
        for values in (hashes * 2, lookup_hashes)
    )
    assert collect_sorted_rows(
        join_on_phrase_hash(occurrences_df, lookup_df)
    ) == sorted(zip(lookup_hashes * 2))
