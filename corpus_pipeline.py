"""Build training tokens from documents: filter, deduplicate, decontaminate, mix and encode.

    spark-submit corpus_pipeline.py TABLES TOKEN_STORE

``data_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables as ``NAME.parquet``.
Every stage except the last preserves all input columns, regardless of their names, and every
stage accepts an empty table. Null text is treated as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from corpuslake import build_session
from corpuslake.llm.decontamination import drop_contaminated
from corpuslake.llm.jaccard_join import drop_near_duplicates
from corpuslake.llm.mixing import mix_sources
from corpuslake.llm.quality_classifier import drop_low_quality
from corpuslake.llm.queries import (
    STANDARD_MIXTURE,
    load,
    train_quality_model,
    store_and_verify,
)
from corpuslake.llm.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and keep documents scoring at least 0.5."""
    return drop_low_quality(docs, train_quality_model(spark, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Texts match if their 5-word shingles have a Jaccard similarity of at least 0.8. Texts with no
    words never match.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items."""
    return drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Copies keep their id."""
    return mix_sources(docs, STANDARD_MIXTURE)


def encode(
    spark: SparkSession, docs: DataFrame, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write each row to a token store, then read back its location, length and checksum."""
    return store_and_verify(docs, path)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(
    spark: SparkSession, data_dir: str, token_store: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    Tokens are written to ``token_store``, by default a new folder under ``spark.checkpoint.dir``.
    """
    *prep_stages, (_, final_stage) = STAGES
    docs = load(spark, data_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in prep_stages:
            docs = workspace.store(stage(spark, docs, data_dir))
        return final_stage(spark, docs, data_dir, token_store)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("token_store", help="a new folder for the token ids")
    args = parser.parse_args()
    result_df = run(build_session("corpus pipeline"), args.tables, args.token_store)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
