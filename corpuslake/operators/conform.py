"""Schema drift detection and safe casting to a target schema."""

from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract, when
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from corpuslake.functions import utc_midnight
from corpuslake.schemas import BRONZE, REQUIRED_COLUMNS
from corpuslake.sources.literals import create_literal_df

_INTEGER_PATTERN = r"\A\s*+([+-]?[0-9]++)\s*+\z"
_TIME_WITH_ZONE_PATTERN = r":\d\d(\.\d*)?\s*[A-Za-z+-]"


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per top-level column with its 1-based position, name and type."""
    fields = (
        (position, name, dtype)
        for name, (position, dtype) in _index_schema_fields(df.schema).items()
    )
    return create_literal_df(
        df.sparkSession, fields, "position int, column string, type string"
    )


def compare_schemas(
    df: DataFrame,
    expected: StructType = BRONZE,
    required: Collection[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Return one row per column in either schema, with status missing, extra, retyped or same."""
    expected_fields = _index_schema_fields(expected)
    actual_fields = _index_schema_fields(df.schema)
    report = []
    for name in expected_fields | actual_fields:
        expected_pos, expected_type = expected_fields.get(name, (None, None))
        actual_pos, actual_type = actual_fields.get(name, (None, None))
        if name not in actual_fields:
            status = "missing"
        elif name not in expected_fields:
            status = "extra"
        else:
            status = "same" if expected_type == actual_type else "retyped"
        is_required = name in required
        report.append(
            (
                name,
                expected_pos,
                actual_pos,
                expected_type,
                actual_type,
                status,
                is_required,
            )
        )
    return create_literal_df(
        df.sparkSession,
        report,
        "column_name string, expected_position int, found_position int, expected_type string, "
        "found_type string, status string, required boolean",
    )


def conform_to_schema(
    df: DataFrame,
    schema: StructType = BRONZE,
    flag_lost: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the columns of ``schema``. Missing columns and failed casts become null.

    ``flag_lost`` maps a column to the name of an additional flag column, which is true where
    the cast turned a non-null value into null.
    """
    converted = {field.name: _strict_cast(df, field) for field in schema}

    def cast_failed(name: str) -> Column:
        if name not in df.columns:
            return lit(False)
        return col(name).isNotNull() & converted[name].isNull()

    flags = {flag: cast_failed(name) for name, flag in (flag_lost or {}).items()}
    return df.select(
        *(value.alias(name) for name, value in (converted | flags).items())
    )


def _strict_cast(df: DataFrame, field: StructField) -> Column:
    """Cast a column to the field's type, returning null instead of truncating.

    Timestamps without a time zone are interpreted as UTC.
    """
    target_type = field.dataType
    typed_null = lit(None).cast(target_type)
    if field.name not in df.columns:
        return typed_null
    value = col(field.name)
    source_type = df.schema[field.name].dataType
    if source_type == target_type:
        return value

    match source_type, target_type:
        case StringType(), IntegralType():
            return regexp_extract(value, _INTEGER_PATTERN, 1).try_cast(target_type)
        case FractionalType(), IntegralType():
            return when(
                value.try_cast(target_type) == value, value.try_cast(target_type)
            )
        case DateType(), TimestampType():
            return utc_midnight(value)
        case TimestampNTZType(), TimestampType():
            return _as_utc(value)
        case StringType(), TimestampType():
            tz_aware = when(
                value.rlike(_TIME_WITH_ZONE_PATTERN), value.try_cast(target_type)
            )
            return tz_aware.otherwise(_as_utc(value.try_cast(TimestampNTZType())))
    try:
        df.select(value.try_cast(target_type))
    except AnalysisException:
        return typed_null
    return value.try_cast(target_type)


def _as_utc(timestamp_ntz: Column) -> Column:
    return concat(timestamp_ntz.cast("string"), lit("Z")).try_cast(TimestampType())


def _index_schema_fields(schema: StructType) -> dict[str, tuple[int, str]]:
    return {
        field.name: (position, field.dataType.simpleString().lower().replace(" ", ""))
        for position, field in enumerate(schema, start=1)
    }
