"""Mix sources to target weights by upsampling and downsampling whole documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from corpuslake.llm.identity import left_join_results, text_or_empty
from corpuslake.llm.tasks import string_column, unique_column_name
from corpuslake.llm.texts import WORD_PATTERN
from corpuslake.operators.lookups import broadcast_if_small
from corpuslake.operators.ordering import compute_running_totals
from corpuslake.sources.scratch import materialize, materialize_with_totals


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a data mixture.

    ``weights`` are integers: either a mapping by source name, where unlisted sources get zero, or a
    sequence cycled over the sources in code-point order, nulls last. A total of ``budget`` times
    the corpus word count is allocated by weight. Each source is capped at ``max_repeats`` times its
    own word count, and any excess is redistributed among the others in the same way.

    Sampling variance can leave a small source far from its target. With multiple ``trials``, each
    source tries that many seeds and uses the closest. This reduces the error by roughly that
    factor, but biases the sampling probability of documents that make up much of their source.
    """

    weights: Mapping[str | None, int] | Sequence[int]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    trials: int = 1


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def compute_source_targets(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``source_size`` and ``target`` in words, and the sampling ``rate``, per ``source``.

    Sources are never collected to the driver, so this scales to one source per website.
    """
    return _compute_targets(_select_doc_sizes(docs, config), config)


def with_copy_counts(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``copies``, the number of times :func:`mix_sources` emits each row.

    Also adds the row's ``size`` in words and its source's ``source_size``, ``target`` and ``rate``.
    """
    trial_col = unique_column_name(docs, "trial")
    targets = broadcast_if_small(
        _targets_with_best_trial(docs, config).withColumnRenamed("trial", trial_col)
    )
    with_rates = left_join_results(docs, targets, {"source": string_column("source")})
    copies = _copy_count(col("rate"), _sampling_hash(config), col(trial_col))
    return with_rates.withColumns({"size": word_count(), "copies": copies}).drop(
        trial_col
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Emit each row unchanged ``floor(rate)`` times, plus once with probability ``rate % 1``.

    Sampling hashes the seed, id and text, so it is deterministic and duplicate rows get the same
    copy count. Null is treated as its own source. Null and empty texts have no words but are copied
    at their source's rate; a source with no words or an empty table yields no rows. Documents are
    not shuffled unless the source lookup table is too large to broadcast.
    """
    rate_col, trial_col, copy_col = (
        unique_column_name(docs, name) for name in ("rate", "trial", "copy")
    )
    rates = _targets_with_best_trial(docs, config).select("source", "rate", "trial")
    lookup = broadcast_if_small(rates.toDF("source", rate_col, trial_col))
    with_rates = left_join_results(docs, lookup, {"source": string_column("source")})
    copies = array_repeat(
        lit(True), _copy_count(col(rate_col), _sampling_hash(config), col(trial_col))
    )
    return with_rates.withColumn(copy_col, explode(copies)).drop(
        rate_col, trial_col, copy_col
    )


def _select_doc_sizes(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    columns = string_column("source"), word_count(), _sampling_hash(config)
    return docs.select(*columns).toDF("source", "size", "lot")


def _compute_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    source_sizes, corpus_totals = materialize_with_totals(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        words=F.sum("source_size"),
    )
    sources = _with_weights(source_sizes, config.weights)
    size = col("source_size")
    weight = col("weight")

    # Water-filling: sources reach their cap in order of words per unit weight. Assuming any prefix
    # is capped gives a lower bound on the others' words per weight, so the true value is the max.
    ranked, totals = compute_running_totals(
        sources.filter(weight > 0), [size / weight], words=size, weights=weight
    )
    remaining_budget = config.budget * (
        corpus_totals["words"] or 0
    ) - config.max_repeats * (col("words") - size)
    remaining_weight = totals["weights"] - (col("weights") - weight)
    words_per_weight = ranked.agg(F.max(remaining_budget / remaining_weight)).first()[0]

    target = least(weight * lit(words_per_weight or 0.0), config.max_repeats * size)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _targets_with_best_trial(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return :func:`compute_source_targets` with each source's best ``trial`` (first on ties)."""
    if config.trials <= 1:
        return compute_source_targets(docs, config).withColumn("trial", lit(0))
    doc_sizes = materialize(_select_doc_sizes(docs, config))
    targets = broadcast_if_small(_compute_targets(doc_sizes, config))

    def evaluate_trial(trial: Column) -> Column:
        sampled_words = F.sum(col("size") * _copy_count(col("rate"), col("lot"), trial))
        return struct(
            F.abs(sampled_words - col("target")).alias("miss"), trial.alias("trial")
        )

    best = least(*(evaluate_trial(lit(trial)) for trial in range(config.trials)))
    with_rates = left_join_results(doc_sizes, targets, {"source": col("source")})
    return with_rates.groupBy(targets.columns).agg(best["trial"].alias("trial"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, int] | Sequence[int]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0)))
    numbered, _ = compute_running_totals(
        sources, [asc_nulls_last("source")], number=lit(1)
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn("weight", lit(list(weights))[weight_index]).drop(
        "number"
    )


def _sampling_hash(config: MixtureConfig) -> Column:
    return xxhash64(lit(config.seed), col("doc_id").cast("bigint"), text_or_empty())


def _copy_count(rate: Column, doc_hash: Column, trial: Column) -> Column:
    uniform_hash = shiftrightunsigned(xxhash64(doc_hash, trial), 11) / 2.0**53
    return (floor(rate) + (uniform_hash < rate - floor(rate)).cast("int")).cast("int")
