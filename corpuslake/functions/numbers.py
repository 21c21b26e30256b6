"""Arithmetic that behaves the same with ANSI mode on and off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when


def zero_if_null(value: Column | str) -> Column:
    """Replace a null sum or mean with zero, preserving its type."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning zero if none match."""
    value = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(when(condition, value)))


def int_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer, rounding up."""
    return int_div(dividend + (divisor - 1), divisor)


def exact(count: Column | str) -> Column:
    """Cast a count to decimal so that cross-multiplied ratios can be compared without overflow."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def format_metric(value: Column | str) -> Column:
    """Format a metric with two decimals and no thousands separators. For display only."""
    return call_function("format_number", value, lit("0.00"))
