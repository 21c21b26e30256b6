"""Structured Streaming versions of the batch jobs, reading from the bronze folder.

Each job starts and returns a streaming query. Progress is checkpointed under the lakehouse root,
so a restarted query resumes where it left off.
"""

from corpuslake.streaming.breaker import (
    day_verdicts,
    held_since,
    lift_hold,
    release_healthy_days,
)
from corpuslake.streaming.intake import Pace
from corpuslake.streaming.refine import refine_stream
from corpuslake.streaming.reports import (
    fold_gold,
    maintain_drift_report,
    maintain_gate_counts,
    maintain_gold,
    streamed_gold,
)

__all__ = [
    "Pace",
    "day_verdicts",
    "fold_gold",
    "held_since",
    "lift_hold",
    "maintain_drift_report",
    "maintain_gate_counts",
    "maintain_gold",
    "refine_stream",
    "release_healthy_days",
    "streamed_gold",
]
