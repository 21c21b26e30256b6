"""Ingest, refine, profile and validate web-text corpora with PySpark."""

from corpuslake.errors import (
    BreachError,
    ConcurrentWriteError,
    DriftError,
    LandingError,
    PoisoningError,
    SchemaError,
)
from corpuslake.operators.drift import Floor, check_drift, enforce
from corpuslake.operators.gate import (
    Rule,
    gate,
    in_range,
    lazy_gate,
    longer_than,
    normalize_text,
    not_null,
    standard_rules,
)
from corpuslake.operators.profile import domain_profile
from corpuslake.plans.end_to_end import run_lakehouse
from corpuslake.plans.gold import build_gold
from corpuslake.plans.guards import drift_gate
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.land import land
from corpuslake.plans.layout import compact
from corpuslake.plans.refine import RefineOptions, refine
from corpuslake.plans.runs import start_run
from corpuslake.session import build_session

__all__ = [
    "BreachError",
    "ConcurrentWriteError",
    "DriftError",
    "Floor",
    "Lakehouse",
    "LandingError",
    "PoisoningError",
    "RefineOptions",
    "Rule",
    "SchemaError",
    "build_gold",
    "build_session",
    "check_drift",
    "compact",
    "domain_profile",
    "drift_gate",
    "enforce",
    "gate",
    "in_range",
    "land",
    "lazy_gate",
    "longer_than",
    "normalize_text",
    "not_null",
    "refine",
    "run_lakehouse",
    "standard_rules",
    "start_run",
]
