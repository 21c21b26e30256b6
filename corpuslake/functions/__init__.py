"""Column expressions that use only built-in functions, so they run in Spark's generated code."""

from corpuslake.functions.addresses import object_folder, object_name, url_domain
from corpuslake.functions.numbers import (
    ceil_div,
    exact,
    format_metric,
    int_div,
    sum_if,
    zero_if_null,
)
from corpuslake.functions.records import records
from corpuslake.functions.text import (
    approx_tokens,
    char_length,
    clean_text,
    collapse_whitespace,
    fingerprint,
    is_longer_once_cleaned,
    is_longer_than,
    words,
)
from corpuslake.functions.times import (
    iso_utc,
    parse_iso_utc,
    run_timestamp,
    shift,
    utc_date,
    utc_midnight,
)

__all__ = [
    "approx_tokens",
    "ceil_div",
    "char_length",
    "clean_text",
    "collapse_whitespace",
    "exact",
    "fingerprint",
    "format_metric",
    "int_div",
    "is_longer_once_cleaned",
    "is_longer_than",
    "iso_utc",
    "object_folder",
    "object_name",
    "parse_iso_utc",
    "records",
    "run_timestamp",
    "shift",
    "sum_if",
    "url_domain",
    "utc_date",
    "utc_midnight",
    "words",
    "zero_if_null",
]
