"""Quality rules with adaptive thresholds per language and source.

German words are longer than English ones, and a programming forum has more symbols than a
newspaper, so fixed thresholds drop good text in one group and pass junk in another. Here a document
fails if any of its signals is far outside the interquartile range for its language and source.
Unlike a fixed percentile cutoff, this drops nothing from a group that has no outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from corpuslake.llm.identity import left_join_results
from corpuslake.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from corpuslake.llm.tasks import (
    Columns,
    string_column,
    unique_column_name,
    with_text_columns,
)
from corpuslake.llm.text_stats import SYMBOLS, TextStats
from corpuslake.llm.texts import Texts
from corpuslake.operators.lookups import broadcast_if_small
from corpuslake.sources.scratch import materialize

_GROUP_COLUMNS = ("lang", "source")
_COUNTS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, "
    "n_repeat_words bigint"
)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. ``least_spread`` is the floor on a group's interquartile range."""

    name: str
    count: str
    per: str
    least_spread: float
    may_be_too_low: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null where it is undefined."""
        return try_divide(col(self.count), col(self.per))


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the global base rules and the adaptive thresholds.

    Each threshold is ``reach`` interquartile ranges beyond its quartile. A group with fewer than
    ``min_documents`` passing the base rules falls back to the language-level thresholds. If the
    language also has too few, only the base rules apply.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    reach: float = 3.0
    min_documents: int = 30
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars", "n_words", 0.5, may_be_too_low=True),
        QualitySignal("symbols", "n_symbols", "n_words", 0.04),
        QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
        QualitySignal("repeats", "n_repeat_words", "n_words", 0.1),
    )


def with_base_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add :class:`TextStats` counts and ``base_failed``, which flags short or repetitive texts."""
    with_stats = with_text_columns(docs, _compute_text_stats, _COUNTS_SCHEMA)
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return with_stats.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def build_signal_sketches(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``signal`` from documents passing the base rules.

    Store the sketches to evaluate later batches. A union of sketch tables is a valid sketch table.
    """
    group_keys = [string_column(name).alias(name) for name in _GROUP_COLUMNS]
    passed = with_base_rules(docs.select(*group_keys, "text"), rules).filter(
        "NOT base_failed"
    )
    values = passed.select(
        *_GROUP_COLUMNS, *(signal.value.alias(signal.name) for signal in rules.signals)
    )
    unpivoted = values.unpivot(list(_GROUP_COLUMNS), None, "signal", "value")
    return build_sketches(unpivoted, [*_GROUP_COLUMNS, "signal"], "value")


def compute_adaptive_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` allowed value per ``lang``, ``source`` and ``signal``."""

    def estimate_quartiles(name: str, *group_cols: str) -> DataFrame:
        estimates = estimate_quantiles(
            merge_sketches(sketches, group_cols), group_cols, lower=0.25, upper=0.75
        )
        reliable_quartiles = when(
            col("count") >= rules.min_documents, struct("lower", "upper")
        )
        return estimates.select(*group_cols, reliable_quartiles.alias(name))

    lang_quartiles = estimate_quartiles("wider", "lang", "signal")
    join_keys = {name: col(name) for name in ("lang", "signal")}
    joined = left_join_results(
        estimate_quartiles("own", *_GROUP_COLUMNS, "signal"), lang_quartiles, join_keys
    )
    lower, upper = (coalesce("own", "wider")[name] for name in ("lower", "upper"))
    iqr_floors = (
        when(col("signal") == signal.name, signal.least_spread)
        for signal in rules.signals
    )
    margin = rules.reach * greatest(upper - lower, *iqr_floors)
    return joined.select(
        *_GROUP_COLUMNS,
        "signal",
        (lower - margin).alias("lowest"),
        (upper + margin).alias("highest")
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Check documents against the base rules and the thresholds for their ``lang`` and ``source``.

    Thresholds come from ``sketches``, which are built from ``docs`` by default. Adds the columns of
    :func:`with_base_rules`, ``failed_signals`` and ``kept``. Thresholds are inclusive. Null and
    empty texts fail the base rules. A null language or source forms its own group, and a group
    missing from the sketches has no thresholds. Duplicate rows are all counted and ids are ignored.
    Extra columns and empty tables follow the conventions of this package.
    """
    if sketches is None:
        sketches = materialize(build_signal_sketches(docs, rules))
    bounds_col = unique_column_name(docs, "allowed")
    entry = struct("signal", struct("lowest", "highest"))
    by_signal = map_from_entries(collect_list(entry))
    thresholds = (
        compute_adaptive_thresholds(sketches, rules)
        .groupBy(*_GROUP_COLUMNS)
        .agg(by_signal.alias(bounds_col))
    )
    join_keys = {name: string_column(name) for name in _GROUP_COLUMNS}
    joined = left_join_results(
        with_base_rules(docs, rules), broadcast_if_small(thresholds), join_keys
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = col(bounds_col)[signal.name]
        too_low = lit(signal.may_be_too_low) & (signal.value < bounds["lowest"])
        return when(too_low | (signal.value > bounds["highest"]), signal.name)

    failed_signals = array_compact(
        array([flag_outlier(signal) for signal in rules.signals])
    )
    result_cols = {
        "failed_signals": failed_signals,
        "kept": ~col("base_failed") & (size(failed_signals) == 0),
    }
    return joined.withColumns(result_cols).drop(bounds_col)


def _compute_text_stats(texts: Texts) -> Columns:
    stats = TextStats(texts)
    return {
        "n_words": stats.words.counts,
        "word_chars": stats.word_chars(),
        "n_symbols": stats.characters(SYMBOLS),
        "n_lines": stats.lines.counts,
        "n_dup_lines": stats.duplicate_lines(),
        "n_repeat_words": stats.repeated_words(),
    }
