"""Tests for the built-in queries on the sample tables, against brute force or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from corpuslake.llm import queries
from corpuslake.llm.subwords import default_tokenizer
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def hash_bucket(doc_id: int, n_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_buckets


@pytest.fixture(scope="module")
def docs(sample_tables):
    return read(sample_tables, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def labels(sample_tables):
    rows = read(sample_tables, "labels", "doc_id", "quality")
    return {doc_id: quality for doc_id, quality in rows if quality is not None}


def test_repeated_word_removal(spark, sample_tables, docs):
    expected = [
        (*row, sha256(kept_text))
        for *row, kept_text in brute_force.deduplicate_word_spans(docs, 20)
    ]
    assert_rows_equal(queries.repeated_word_removal(spark, sample_tables), expected)


def test_repeated_byte_removal(spark, sample_tables, docs):
    deduped_rows = brute_force.deduplicate_byte_spans(docs, 200)
    expected = [(*row, sha256(kept_bytes)) for *row, kept_bytes in deduped_rows]
    assert_rows_equal(queries.repeated_byte_removal(spark, sample_tables), expected)


def test_main_texts_match_article_content(spark, sample_tables):
    expected = []
    for page_id, url, page in read(sample_tables, "pages", "page_id", "url", "html"):
        article = "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.main_texts(spark, sample_tables), expected)


def test_language_model_scores(spark, sample_tables, docs):
    scores_df = queries.language_model_scores(spark, sample_tables).cache()
    train_docs = [doc for doc in docs if hash_bucket(doc[0], 7) != 2]
    expected = brute_force.compute_unigram_scores(docs, train_docs)
    assert_rows_equal(
        scores_df.select(scores_df.columns[:6]),
        [(doc_id, hash_bucket(doc_id, 7) == 2, *rest) for doc_id, *rest in expected],
    )
    scores, n_subwords = np.array(
        collect_sorted_rows(scores_df.filter("held_out"), "score", "n_subwords")
    ).T
    assert (scores < 0).all() and 10 ** (-scores.sum() / n_subwords.sum()) < 250
    scores_df.unpersist()


def test_source_mix_is_within_tolerance_of_targets(spark, sample_tables, docs):
    mixed_rows = queries.source_mix(spark, sample_tables).collect()
    word_counts = {doc_id: len(brute_force.words(text)) for doc_id, text in docs}
    assert {row.doc_id: row.size for row in mixed_rows} == word_counts
    assert all(
        row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in mixed_rows
    )
    targets = {row.source: row.target for row in mixed_rows}
    sampled_words = Counter()
    variance = Counter()
    for row in mixed_rows:
        sampled_words[row.source] += row.taken
        variance[row.source] += row.size**2 / 4
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))
    # The probability that all 32 trials are off by over 0.25 standard deviations is below 0.1%.
    assert all(
        abs(sampled_words[source] - targets[source]) < variance[source] ** 0.5 / 4
        for source in targets
    )


def test_benchmark_contamination(spark, sample_tables, docs):
    reference_rows = brute_force.compute_contamination(
        docs, read(sample_tables, "benchmark", "item_id", "text"), 13
    )
    expected = [
        (*row, len(ids), sha256(",".join(ids)), is_contaminated)
        for *row, ids, is_contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, sample_tables), expected)


def test_near_duplicate_classes(spark, sample_tables, docs):
    expected = brute_force.classes(docs, 3, "0.9")
    assert_rows_equal(queries.near_duplicate_classes(spark, sample_tables), expected)


def test_stored_token_ids(spark, sample_tables, docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    start = 0
    for doc_id, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert_rows_equal(queries.stored_token_ids(spark, sample_tables), expected)


def test_quality_scores_predict_held_out_labels(spark, sample_tables, docs, labels):
    scores = queries.quality_scores(spark, sample_tables).collect()
    assert len(scores) == len(docs)
    assert all(row.held_out == (hash_bucket(row.doc_id, 3) == 1) for row in scores)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_quality_verdicts_keep_only_high_quality_documents(
    spark, sample_tables, docs, labels
):
    verdicts_df = queries.quality_verdicts(spark, sample_tables)
    expected = [
        (doc_id, *brute_force.compute_quality_signals(text)) for doc_id, text in docs
    ]
    assert_rows_equal(verdicts_df.select(verdicts_df.columns[:7]), expected)
    rows = verdicts_df.collect()
    assert not any(row.kept for row in rows if row.base_failed)
    high_quality_kept = [
        row.kept for row in rows if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in rows if labels.get(row.doc_id) == 0]
    assert np.mean(high_quality_kept) >= 0.98 and np.mean(low_quality_kept) <= 0.1
