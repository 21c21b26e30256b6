"""Declared schemas of the lakehouse's input tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from corpuslake.errors import SchemaError


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


BRONZE = StructType(
    _fields(
        id=StringType(),
        text=StringType(),
        url=StringType(),
        int_score=LongType(),
        score=DoubleType(),
        language=StringType(),
        language_score=DoubleType(),
        token_count=LongType(),
        dump=StringType(),
        crawled_at=TimestampType(),
        shard=StringType(),
        landed_at=TimestampType(),
    )
)

DEAD_LETTERS = StructType(
    _fields(run_id=LongType())
    + BRONZE.fields
    + _fields(rejection_reason=StringType(), rejected_at=TimestampType())
)

GOLD = StructType(
    _fields(
        domain=StringType(),
        total_documents=LongType(),
        avg_tokens_per_doc=DoubleType(),
        avg_educational_score=DoubleType(),
    )
)

AUDIT_LOG = StructType(
    _fields(
        run_id=LongType(),
        job_name=StringType(),
        execution_timestamp=StringType(),
        env_mode=StringType(),
        records_processed_clean=LongType(),
        records_rejected_dlq=LongType(),
        status=StringType(),
    )
)

SCORE_REVISIONS = StructType(
    _fields(id=StringType(), int_score=LongType(), scored_at=TimestampType())
)

LAKE_OBJECTS = StructType(
    _fields(object_path=StringType(), size_bytes=LongType(), created_at=TimestampType())
)

GATE_COLUMNS = ("id", "text", "int_score")
REQUIRED_COLUMNS = ("id", "text", "url", "int_score")


def require_columns(schema: StructType, column_names: Sequence[str]) -> None:
    """Fail fast with a ``SchemaError`` that lists all missing columns."""
    missing = [name for name in column_names if name not in schema.names]
    if missing:
        raise SchemaError(f"missing required column(s): {', '.join(missing)}")


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, adding new columns and raising ``SchemaError`` on a type change."""
    fields = {field.name: field for field in existing}
    for field in incoming:
        existing_type = fields.setdefault(field.name, field).dataType.simpleString()
        incoming_type = field.dataType.simpleString()
        if existing_type != incoming_type:
            raise SchemaError(
                f"column {field.name} is stored as {existing_type} but arrives as {incoming_type}"
            )
    return StructType(list(fields.values()))
