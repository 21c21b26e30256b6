"""Text normalization and the row-level quality gate."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    when,
)

from corpuslake.functions import (
    clean_text,
    is_longer_once_cleaned,
    is_longer_than,
    run_timestamp,
)

# Default quality gate thresholds and the rejection reason stored with every dead letter.
MIN_LENGTH = 200
MIN_SCORE = 0
MAX_SCORE = 5
REJECTION_REASON = (
    "Failed Invariant Verification (Null values, short text, or out-of-bounds score)"
)

OnUnknown = Literal["reject", "drop"]


def normalize_text(
    bronze: DataFrame, text_col: str = "text", out: str = "cleaned_text"
) -> DataFrame:
    """Add a cleaned text column, preserving all rows and columns.

    Spark would inline a plain expression into every downstream filter that references it,
    cleaning each text several times. Exploding a single-element array evaluates it once, while
    filters on other columns are still pushed down to the scan.
    """
    return bronze.withColumn(out, explode(array(clean_text(text_col))))


@dataclass(frozen=True, eq=False)
class Rule:
    """A named row-level validation rule. A null condition means the result is unknown."""

    name: str
    holds: Column

    @property
    def passes(self) -> Column:
        """Whether a row passes the rule, treating null as false."""
        return self.holds.eqNullSafe(True)


def not_null(column: str, name: str | None = None) -> Rule:
    """Build a rule requiring a non-null value. Empty strings pass."""
    return Rule(name or f"{column}_present", col(column).isNotNull())


def longer_than(column: str, length: int, name: str | None = None) -> Rule:
    """Build a rule requiring text strictly longer than ``length`` code points."""
    return Rule(name or f"{column}_length", is_longer_than(column, length))


def in_range(column: str, low: float, high: float, name: str | None = None) -> Rule:
    """Build a rule requiring a value between ``low`` and ``high``, inclusive."""
    return Rule(name or f"{column}_range", col(column).between(low, high))


def standard_rules(
    min_length: int = MIN_LENGTH, min_score: int = MIN_SCORE, max_score: int = MAX_SCORE
) -> list[Rule]:
    """Return the default rules: non-null id and text, minimum text length and score range."""
    return [
        not_null("id", "id_present"),
        not_null("cleaned_text", "text_present"),
        longer_than("cleaned_text", min_length, "min_length"),
        in_range("int_score", min_score, max_score, "score_range"),
    ]


def standard_failure_conditions(min_length: int = MIN_LENGTH) -> dict[str, Column]:
    """Return the standard failure conditions for raw rows, separating nulls from invalid values."""
    return {
        "null_id": col("id").isNull(),
        "null_text": col("text").isNull(),
        "short_text": ~is_longer_once_cleaned("text", min_length),
        "null_score": col("int_score").isNull(),
        "bad_score": ~col("int_score").between(MIN_SCORE, MAX_SCORE),
    }


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND, using SQL three-valued logic."""
    return reduce(and_, conditions, lit(True))


class QualityGate:
    """Split normalized documents into accepted and rejected rows using validation rules.

    A row is accepted when every rule is true. It is undecided when no rule is false but at least
    one is null, as with a missing score. Undecided rows are rejected by default so that every row
    is accounted for; ``on_unknown="drop"`` excludes them from both outputs instead.
    """

    def __init__(
        self,
        normalized: DataFrame,
        rules: Sequence[Rule] | None = None,
        on_unknown: OnUnknown = "reject",
    ):
        if on_unknown not in ("reject", "drop"):
            raise ValueError(
                f"on_unknown must be 'reject' or 'drop', not {on_unknown!r}"
            )
        self.rows = normalized
        self.rules = standard_rules() if rules is None else list(rules)
        if len({rule.name for rule in self.rules}) < len(self.rules):
            raise ValueError("rule names must be unique")
        self.on_unknown = on_unknown
        self._verdict = all_of(rule.holds for rule in self.rules)

    @property
    def is_accepted(self) -> Column:
        """Whether a row belongs in silver. Never null."""
        return self._verdict.eqNullSafe(True)

    @property
    def is_undecided(self) -> Column:
        """Whether at least one rule is null for a row and none is false."""
        return self._verdict.isNull()

    @property
    def is_rejected(self) -> Column:
        """Whether a row belongs in the dead-letter table. Never null."""
        return self._rejects(self._verdict)

    @property
    def failed_rules(self) -> Column:
        """Comma-separated names of the rules that a row does not pass."""
        return concat_ws(",", *(when(~rule.passes, rule.name) for rule in self.rules))

    @property
    def accepted(self) -> DataFrame:
        """The accepted rows. The filter is a plain conjunction to allow predicate pushdown."""
        return self.rows.filter(self._verdict)

    @property
    def rejected(self) -> DataFrame:
        """The rejected rows."""
        return self.rows.filter(self.is_rejected)

    def counts(self, *group_by: str | Column) -> DataFrame:
        """Count total, accepted, undecided and rejected rows, overall or per group."""
        is_valid = col("_verdict")
        return (
            self.rows.withColumn("_verdict", self._verdict)
            .groupBy(*group_by)
            .agg(
                count("*").alias("row_count"),
                count_if(is_valid).alias("accepted"),
                count_if(is_valid.isNull()).alias("undecided"),
                count_if(self._rejects(is_valid)).alias("rejected"),
            )
        )

    def verdicts(self, *columns: str) -> DataFrame:
        """Return ``columns``, one result column per rule, ``accepted`` and ``failed_rules``."""
        return self.rows.select(
            *columns,
            *(rule.holds.alias(rule.name) for rule in self.rules),
            self.is_accepted.alias("accepted"),
            self.failed_rules.alias("failed_rules"),
        )

    def _rejects(self, is_valid: Column) -> Column:
        return (
            is_valid.eqNullSafe(False)
            if self.on_unknown == "drop"
            else ~is_valid.eqNullSafe(True)
        )


def gate(
    bronze: DataFrame,
    rules: Sequence[Rule] | None = None,
    on_unknown: OnUnknown = "reject",
) -> QualityGate:
    """Normalize raw documents and build a quality gate for them."""
    return QualityGate(normalize_text(bronze), rules, on_unknown)


def lazy_gate(bronze: DataFrame, on_unknown: OnUnknown = "reject") -> QualityGate:
    """Build the standard quality gate for reports that read little or none of the cleaned text.

    Rows and validation results are identical to those of :func:`gate`. The rules are defined on
    the raw text, so Spark prunes the cleaning step when ``cleaned_text`` is unused downstream.
    :func:`gate` is cheaper when all of the cleaned text is read.
    """
    raw_conditions = {
        "text_present": col("text").isNotNull(),
        "min_length": is_longer_once_cleaned("text", MIN_LENGTH),
    }
    rules = [
        Rule(rule.name, raw_conditions.get(rule.name, rule.holds))
        for rule in standard_rules()
    ]
    return QualityGate(
        bronze.withColumn("cleaned_text", clean_text("text")), rules, on_unknown
    )


def annotate_rejects(
    rejected: DataFrame,
    rejected_at: datetime | None = None,
    reason: str | Column = REJECTION_REASON,
) -> DataFrame:
    """Add the rejection reason and timestamp to rejected rows."""
    return rejected.withColumns(
        {"rejection_reason": lit(reason), "rejected_at": run_timestamp(rejected_at)}
    )
