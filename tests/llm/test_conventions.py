"""Contract tests for how operators and pipeline stages handle empty input and extra columns."""

import pytest
from pyspark.sql.functions import xxhash64

import corpus_pipeline
from corpuslake.llm.byte_repeats import remove_repeated_bytes
from corpuslake.llm.decontamination import find_contamination
from corpuslake.llm.extraction import extract_main_text, fit_block_classifier
from corpuslake.llm.jaccard_join import similarity_classes
from corpuslake.llm.language_model import score_texts, train_language_model
from corpuslake.llm.mixing import MixtureConfig, with_copy_counts
from corpuslake.llm.quality_classifier import fit_quality_model, score_quality
from corpuslake.llm.quality_rules import apply_quality_rules
from corpuslake.llm.unigram import score_by_unigrams
from corpuslake.llm.word_repeats import remove_repeated_words
from tests.comparison import collect_sorted_rows
from tests.faults import with_first_attempt_failure
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, html string, lang string, source string"


def classify(df):
    return score_quality(
        df, fit_quality_model(df, df.selectExpr("doc_id", "1 AS quality"))
    )


def decontaminate(df):
    return find_contamination(
        df, df.selectExpr("doc_id AS item_id", "left(text, 9) AS text")
    )


# Each operator, paired with the conflicting columns that its output overwrites.
OPERATORS = {
    "repeated words": (remove_repeated_words, []),
    "repeated bytes": (remove_repeated_bytes, []),
    "extraction": (lambda df: extract_main_text(df, fit_block_classifier(df)), []),
    "attention": (lambda df: score_texts(df, train_language_model(df)), ["score"]),
    "unigrams": (lambda df: score_by_unigrams(df, df), []),
    "mixing": (lambda df: with_copy_counts(df, MixtureConfig([1])), ["rate", "size"]),
    "contamination": (decontaminate, []),
    "classes": (similarity_classes, []),
    "classifier": (classify, ["score"]),
    "rules": (apply_quality_rules, ["kept"]),
}


@pytest.fixture
def odd(spark, tmp_path):
    """Create edge-case rows with null and duplicate ids. Each task fails on its first attempt."""
    texts = [*EDGE_CASE_TEXTS, prose(1, 110_000)]
    rows = [(n // 2 or None, text, text, None, None) for n, text in enumerate(texts)]
    docs_df = make_df(spark, rows + rows[:5], SCHEMA).coalesce(1)
    return with_conflicting_columns(
        with_first_attempt_failure(docs_df, tmp_path / "lost")
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_rows_and_passthrough_columns(spark, odd, name):
    operator, overwritten_cols = OPERATORS[name]
    result_df = operator(odd)
    passthrough_cols = [
        column for column in CONFLICTING_COLUMNS if column not in overwritten_cols
    ]
    table = result_df.toArrow()
    assert (
        table.select(passthrough_cols).to_pylist()
        == [{column: column for column in passthrough_cols}] * 15
    )
    assert len(set(result_df.columns)) == len(result_df.columns)

    empty_result_df = operator(with_conflicting_columns(make_df(spark, [], SCHEMA)))
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_do_not_modify_retained_rows(spark, sample_tables, odd, name, stage):
    result_df = stage(spark, odd, sample_tables)
    if stage is corpus_pipeline.encode:
        assert collect_sorted_rows(result_df, "doc_id") == collect_sorted_rows(
            odd, "doc_id"
        )
    else:
        assert result_df.dtypes == odd.dtypes
        output_hashes, input_hashes = (
            set(collect_sorted_rows(df.select(xxhash64("*"))))
            for df in (result_df, odd)
        )
        assert output_hashes and output_hashes <= input_hashes
    assert stage(spark, make_df(spark, [], SCHEMA), sample_tables).collect() == []
