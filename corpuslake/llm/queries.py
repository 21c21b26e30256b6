"""Queries that run each operator on a full table and return one row of metrics per input row.

The data directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``, each as
``NAME.parquet``. Texts and id sequences are reported as digests, so two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from corpuslake.llm.additive_model import AdditiveModel
from corpuslake.llm.byte_repeats import remove_repeated_bytes
from corpuslake.llm.decontamination import find_contamination
from corpuslake.llm.extraction import extract_main_text, fit_block_classifier
from corpuslake.llm.identity import left_join_results, document_keys
from corpuslake.llm.jaccard_join import similarity_classes
from corpuslake.llm.language_model import attention_scores
from corpuslake.llm.mixing import MixtureConfig, with_copy_counts
from corpuslake.llm.quality_classifier import fit_quality_model, score_quality
from corpuslake.llm.quality_rules import apply_quality_rules
from corpuslake.llm.token_store import read_tokens, write_tokens
from corpuslake.llm.unigram import unigram_scores
from corpuslake.llm.word_repeats import remove_repeated_words
from corpuslake.sources.filesystem import join
from corpuslake.sources.scratch import new_scratch_path

STANDARD_MIXTURE = MixtureConfig(
    weights=(5, 2, 1), budget=1.0, max_repeats=3, trials=32
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(join(data_dir, f"{table}.parquet"))


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences and summarize what remains of each document."""
    deduplicated = remove_repeated_words(load(spark, data_dir, "documents"), window=20)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = load(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under two language models trained on 6/7 of the documents."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, of=7))
    is_train = ~col("held_out")
    baseline = unigram_scores(docs, docs.filter(is_train)).hint("merge")
    scores = attention_scores(docs, is_train).join(baseline, list(document_keys()))
    return left_join_results(docs, scores.hint("merge"), document_keys()).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that the standard mixture samples from each document."""
    mixed = with_copy_counts(load(spark, data_dir, "documents"), STANDARD_MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    tables = (load(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with 3-word shingle Jaccard similarity >= 0.9."""
    clusters = similarity_classes(
        load(spark, data_dir, "documents"), width=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and return each one's offset, length and checksum."""
    return store_and_verify(load(spark, data_dir, "documents"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and summarize what remains of each document."""
    return remove_repeated_bytes(load(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = load(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(spark, data_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and its language and source thresholds."""
    return apply_quality_rules(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_signals", ",").alias("failed_signals"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labelled documents, holding out one third."""
    labels = load(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return fit_quality_model(load(spark, data_dir, "documents"), labels)


def store_and_verify(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write a token store (to shared scratch space by default), read it back and checksum it."""
    path = path or new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path)
    stored = read_tokens(docs.sparkSession, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the id's CRC-32 modulo ``of`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
