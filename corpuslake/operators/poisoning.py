"""Screen an incoming batch for data poisoning that leaves scores and lengths looking normal.

Three signals are computed from the text, using trusted historical data as the baseline:

* *disguised* documents have an acceptable score but resemble low-scoring historical documents;
* *unfamiliar* documents have an acceptable score but few of the baseline's common words, as with
  gibberish or an encoded payload;
* *planted* documents share a phrase that is rare in the baseline, as with an injected trigger or
  mass duplication. They are also *spread* if that phrase occurs on multiple sites, which
  distinguishes it from site-specific boilerplate.

Clean crawls occasionally show all of these. A signal triggers an alert only when it is
significantly more frequent than in held-out historical data screened the same way.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from corpuslake.errors import PoisoningError
from corpuslake.functions import char_length, records, zero_if_null
from corpuslake.operators.drift import DEFAULT_DRIFT_THRESHOLDS, Floor, meets_floors
from corpuslake.operators.lookups import broadcast_if_small
from corpuslake.operators.phrases import (
    join_on_phrase_hash,
    count_phrases,
    shard_fold,
    total_text_bytes,
    with_words,
    word_ngrams,
)
from corpuslake.operators.word_model import WordModel, is_held_out
from corpuslake.sources.scratch import materialize, materialize_with_totals


@dataclass(frozen=True)
class ScreeningConfig:
    """Sensitivity settings for screening. Minimum counts are independent of batch size."""

    junk_score: int = 1
    """Historical documents at or below this score are the low-quality training examples."""
    min_common_share: float = 0.2
    """A document is unfamiliar if its share of common baseline words is below this value."""
    min_flagged: int = 5
    """Minimum number of documents a signal must flag to trigger an alert."""
    flagged_lift: float = 2.0
    """Minimum ratio of observed to expected flagged documents to trigger an alert."""
    min_surprise: float = 20.0
    """Minimum G statistic for that excess; 20 is a p-value of about 1 in 250,000."""
    phrase_words: int = 5
    """Number of words in a phrase (the n-gram length)."""
    min_phrase_documents: int = 10
    """Minimum document frequency in the batch for a phrase to count as injected."""
    min_known_documents: int = 3
    """Minimum historical document frequency for a phrase to be included in the baseline."""
    phrase_lift: float = 20.0
    """A baseline phrase also counts as injected if its share of documents grows by this factor."""


@dataclass(frozen=True)
class ScreeningBaseline:
    """Precomputed statistics for screening batches without rereading historical documents.

    ``phrases`` holds the ``history_documents`` count of each known ``phrase_hash``. ``usual_rates``
    holds the share of documents flagged by each signal, for the ``shard`` and ``delivery`` scopes.
    """

    screening: ScreeningConfig
    documents: int
    words: WordModel
    phrases: DataFrame
    usual_rates: dict[str, dict[str, float]]


# Accepted documents, or a baseline fitted on them by :func:`fit_screening_baseline`.
History = DataFrame | ScreeningBaseline

DEFAULT_SCREENING_CONFIG = ScreeningConfig()

_NUM_FOLDS = 5
_PHRASE_SIGNALS = ("planted", "spread")
# New boilerplate arrives in bursts, so compare shards to a high quantile of historical shard rates.
_SHARD_QUANTILE = 0.99


def fit_screening_baseline(
    history: History, config: ScreeningConfig = DEFAULT_SCREENING_CONFIG
) -> ScreeningBaseline:
    """Fit the word model and compute phrase counts and signal rates from historical documents."""
    if isinstance(history, ScreeningBaseline):
        return history
    model = WordModel.fit(
        history.filter(~is_held_out(_NUM_FOLDS)), _is_low_quality(config)
    )
    word_rates = _compute_baseline_word_rates(model, history, config)

    fold_size_exprs = (
        count_if(shard_fold(_NUM_FOLDS) == fold) for fold in range(_NUM_FOLDS)
    )
    total_bytes, *fold_sizes = history.agg(total_text_bytes(), *fold_size_exprs).first()
    length = config.phrase_words
    min_documents = config.min_known_documents
    known_phrases_df = materialize(
        count_phrases(history, total_bytes, length, min_documents, _NUM_FOLDS)
    )

    # Each fold of shards is screened against the others, and each site against all other sites.
    document_count = col("documents")
    would_be_flagged = ~col("spread") & (document_count >= config.min_phrase_documents)
    for fold, size in enumerate(fold_sizes):
        if 0 < size < sum(fold_sizes):
            in_fold_count = col("per_fold")[fold]
            size_ratio = size / (sum(fold_sizes) - size)
            would_be_flagged |= _is_injected(
                in_fold_count, document_count - in_fold_count, size_ratio, config
            )
    phrase_rates = _compute_baseline_phrase_rates(
        history, known_phrases_df.filter(would_be_flagged), config
    )

    phrases_df = known_phrases_df.select(
        "phrase_hash", document_count.alias("history_documents")
    )
    baseline_rates = {
        scope: word_rates | rates for scope, rates in phrase_rates.items()
    }
    return ScreeningBaseline(config, sum(fold_sizes), model, phrases_df, baseline_rates)


def planted_documents(
    history: History,
    batch_df: DataFrame,
    config: ScreeningConfig = DEFAULT_SCREENING_CONFIG,
) -> DataFrame:
    """Return ``shard``, ``id``, a ``phrase`` and ``spread`` per document with injected phrases."""
    return _find_injected(
        fit_screening_baseline(history, config), *_materialize_delivery(batch_df)
    )


def find_suspect_documents(
    history: History,
    batch_df: DataFrame,
    config: ScreeningConfig = DEFAULT_SCREENING_CONFIG,
) -> DataFrame:
    """Return the documents to review after an alert, one row per document and signal (``sign``).

    Rows for the ``planted`` signal include a ``phrase`` and the ``spread`` flag. The others include
    ``junk_probability`` and ``common_share``, the share of common words.
    """
    baseline, (batch_df, size) = fit_screening_baseline(
        history, config
    ), _materialize_delivery(batch_df)
    scored_df = baseline.words.score(batch_df, "shard", "id", "int_score")
    signal_conditions = _word_signals(baseline.screening).items()
    signals = records(
        {"sign": name, "shown": condition} for name, condition in signal_conditions
    )
    junk_probability = col("probability").alias("junk_probability")
    flagged_df = scored_df.select(
        "shard", "id", signals, junk_probability, "common_share"
    ).filter("shown")
    injected_df = _find_injected(baseline, batch_df, size).withColumn(
        "sign", lit("planted")
    )
    return flagged_df.drop("shown").unionByName(injected_df, allowMissingColumns=True)


def build_poisoning_report(
    history: History,
    batch_df: DataFrame,
    config: ScreeningConfig = DEFAULT_SCREENING_CONFIG,
    drift_thresholds: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS,
) -> DataFrame:
    """Report signal counts and a verdict for each shard and for the whole batch.

    The whole batch is also tested because low-rate poisoning may not stand out in any one shard.
    ``verdict`` is ``clean`` if no signal triggers an alert. Otherwise it is ``polluted`` if the
    rows also fail the drift thresholds, and ``poisoned`` if they pass. If ``history`` is already a
    fitted baseline, its own settings override ``config``.
    """
    baseline, (batch_df, size) = fit_screening_baseline(
        history, config
    ), _materialize_delivery(batch_df)
    config = baseline.screening
    signals = _word_signals(config) | {
        "planted": isnotnull("phrase"),
        "spread": col("spread"),
    }

    with_length_df = batch_df.withColumn("char_length", char_length("cleaned_text"))
    signals_df = baseline.words.score(
        with_length_df, "shard", "int_score", "char_length"
    ).unionByName(
        _find_injected(baseline, batch_df, size).drop("id"), allowMissingColumns=True
    )
    is_batch_total = grouping("shard") == 1
    count_exprs = []
    for signal, condition in signals.items():
        baseline_rates = {
            scope: rates[signal] for scope, rates in baseline.usual_rates.items()
        }
        rate = when(is_batch_total, baseline_rates["delivery"]).otherwise(
            baseline_rates["shard"]
        )
        if signal in _PHRASE_SIGNALS:
            # One new phrase flags many documents at once, so add a constant to the expected count.
            expected = count("probability") * rate + config.min_phrase_documents / 2
        else:
            expected = count_if(~_is_low_quality(config)) * rate
        count_exprs.append(count_if(condition).alias(f"{signal}_documents"))
        count_exprs.append(expected.alias(f"{signal}_expected"))
    rollup_df = signals_df.rollup("shard").agg(
        when(is_batch_total, "delivery").otherwise("shard").alias("scope"),
        count("probability").alias("documents"),
        avg("int_score").alias("avg_quality"),
        avg("char_length").alias("avg_char_length"),
        *count_exprs,
        F.min("phrase").alias("planted_phrase"),
    )
    has_alert = reduce(
        or_, (_exceeds_alert_thresholds(signal, config) for signal in signals)
    )
    passes_drift_check = meets_floors(drift_thresholds)
    verdict = (
        when(~has_alert, "clean")
        .when(passes_drift_check, "poisoned")
        .otherwise("polluted")
    )
    return rollup_df.select(
        "scope",
        *(name for name in rollup_df.columns if name != "scope"),
        passes_drift_check.alias("meets_floors"),
        verdict.alias("verdict"),
    )


def raise_if_poisoned(report_df: DataFrame) -> None:
    """Raise :class:`PoisoningError` unless every verdict of a poisoning report is ``clean``."""
    alerts_df = report_df.filter(col("verdict") != "clean")
    alert_count, shard_count, example_shard = alerts_df.agg(
        count("*"), count("shard"), F.min("shard")
    ).first()
    if alert_count:
        raise PoisoningError(shard_count, example_shard)


def _materialize_delivery(batch_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    projected_df = batch_df.select("shard", "id", "url", "int_score", "cleaned_text")
    indexed_df = projected_df.withColumn("_document", monotonically_increasing_id())
    return materialize_with_totals(
        indexed_df, documents=count("*"), bytes=total_text_bytes()
    )


def _find_injected(
    baseline: ScreeningBaseline, batch_df: DataFrame, size: dict[str, int]
) -> DataFrame:
    config = baseline.screening
    length = config.phrase_words
    min_documents = config.min_phrase_documents
    frequent_phrases_df = materialize(
        count_phrases(batch_df, size["bytes"], length, min_documents).drop("per_fold")
    )
    known_phrases_df = baseline.phrases.join(
        broadcast_if_small(frequent_phrases_df.select("phrase_hash")), "phrase_hash"
    )
    baseline_count = zero_if_null("history_documents")
    size_ratio = size["documents"] / max(baseline.documents, 1)
    is_injected = _is_injected(col("documents"), baseline_count, size_ratio, config)
    injected_phrases_df = frequent_phrases_df.join(
        known_phrases_df, "phrase_hash", "left"
    ).filter(is_injected)

    # Track phrases by index in the document's sorted n-grams; look up the text once one is chosen.
    sorted_ngrams = sort_array(word_ngrams(length))
    matches_df = broadcast_if_small(
        _find_documents_with_phrases(batch_df, sorted_ngrams, injected_phrases_df)
    )
    first_match_df = with_words(batch_df.join(matches_df, "_document")).select(
        "shard",
        "id",
        "spread",
        explode(F.slice(sorted_ngrams, col("place") + 1, 1)).alias("phrase"),
    )
    return first_match_df.select(
        "shard", "id", concat_ws(" ", "phrase.*").alias("phrase"), "spread"
    )


def _is_injected(
    observed_count: Column,
    baseline_count: Column,
    size_ratio: float,
    config: ScreeningConfig,
) -> Column:
    has_spiked = observed_count >= config.phrase_lift * size_ratio * baseline_count
    is_new = baseline_count < config.min_known_documents
    return (observed_count >= config.min_phrase_documents) & (is_new | has_spiked)


def _find_documents_with_phrases(
    silver_df: DataFrame, ngrams: Column, phrases_df: DataFrame, *keep_columns: str
) -> DataFrame:
    """Return each ``_document`` whose ``ngrams`` include a phrase from ``phrases_df``.

    Rows include ``keep_columns``, the index of the first matching n-gram (``place``), and whether
    any match occurs on multiple sites (``spread``). If there are no phrases, no documents are read.
    """
    occurrences_df = (
        with_words(silver_df)
        .select("_document", *keep_columns, posexplode(ngrams).alias("place", "phrase"))
        .select(
            "_document", *keep_columns, "place", xxhash64("phrase").alias("phrase_hash")
        )
    )
    return (
        join_on_phrase_hash(occurrences_df, phrases_df.select("phrase_hash", "spread"))
        .groupBy("_document", *keep_columns)
        .agg(F.min("place").alias("place"), bool_or("spread").alias("spread"))
    )


def _compute_baseline_phrase_rates(
    history_df: DataFrame, phrases_df: DataFrame, config: ScreeningConfig
) -> dict[str, dict[str, float]]:
    indexed_df = history_df.withColumn("_document", monotonically_increasing_id())
    matches_df = _find_documents_with_phrases(
        indexed_df, word_ngrams(config.phrase_words), phrases_df, "shard"
    )
    flagged_df = matches_df.select("shard", "spread")
    grouped_by_shard = flagged_df.unionByName(
        history_df.select("shard"), allowMissingColumns=True
    ).groupBy("shard")
    shard_counts_df = grouped_by_shard.agg(
        count_if(isnull("spread")).alias("documents"),
        count("spread").alias("planted"),
        count_if("spread").alias("spread"),
    )
    document_count = col("documents")
    rate_fns = {
        "delivery": lambda signal: F.sum(signal) / F.sum(document_count),
        "shard": lambda signal: percentile_approx(
            col(signal) / document_count, _SHARD_QUANTILE
        ),
    }
    rate_exprs = (
        struct(
            [zero_if_null(rate_fn(signal)).alias(signal) for signal in _PHRASE_SIGNALS]
        ).alias(scope)
        for scope, rate_fn in rate_fns.items()
    )
    return shard_counts_df.agg(*rate_exprs).first().asDict(recursive=True)


def _is_low_quality(config: ScreeningConfig) -> Column:
    return col("int_score") <= config.junk_score


def _word_signals(config: ScreeningConfig) -> dict[str, Column]:
    """Return the condition for each document-level signal, based on word model scores."""
    is_acceptable = ~_is_low_quality(config)
    return {
        "disguised": is_acceptable & (col("probability") > 0.5),
        "unfamiliar": is_acceptable & (col("common_share") < config.min_common_share),
    }


def _compute_baseline_word_rates(
    model: WordModel, history_df: DataFrame, config: ScreeningConfig
) -> dict[str, float]:
    """Compute each word signal's smoothed rate on held-out documents with acceptable scores."""
    holdout_df = model.score(
        history_df.filter(is_held_out(_NUM_FOLDS) & ~_is_low_quality(config)),
        "int_score",
    )
    rate_exprs = (
        ((count_if(condition) + 1) / (count("*") + 1)).alias(signal)
        for signal, condition in _word_signals(config).items()
    )
    return holdout_df.agg(*rate_exprs).first().asDict()


def _exceeds_alert_thresholds(signal: str, config: ScreeningConfig) -> Column:
    observed = col(f"{signal}_documents")
    expected = col(f"{signal}_expected")
    g_statistic = 2 * (
        observed * log(try_divide(observed, expected)) - (observed - expected)
    )
    return (
        (observed >= config.min_flagged)
        & (observed >= config.flagged_lift * expected)
        & (g_statistic >= config.min_surprise)
    )
