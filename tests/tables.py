"""Builders for small test input tables. All texts, URLs and data defects are synthetic."""

import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpuslake import gate
from corpuslake.queries.inputs import OFF_SCHEMA, SCHEMAS
from corpuslake.schemas import BRONZE

LANDED_AT = datetime(2026, 1, 10, 12, tzinfo=UTC)

DRIFTED_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "int_score": pa.string(),
        "score": pa.float32(),
        "language": pa.string(),
        "dump": pa.string(),
        "crawled_at": pa.date32(),
        "response": pa.struct({"mime_type": pa.string(), "http_status": pa.int32()}),
        "tags": pa.list_(pa.string()),
        "shard": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
    }
)

EDGE_CASE_SHARDS = [
    "a.parquet",
    "A.parquet",
    "007",
    "7",
    "",
    "x/y=z",
    "50% {a,b} [1]*+é ",
    "_hid",
    "x._COPYING_",
    "__HIVE_DEFAULT_PARTITION__",
    "\x00\U0001f600" + "long" * 100,
]


def prose(length: int) -> str:
    """Return clean text of exactly `length` characters."""
    return ("word " * length)[: length - 1] + "."


def make_document(id: str | None = "doc", **overrides) -> dict:
    """Build a raw row whose defaults pass the quality gate and both drift thresholds."""
    defaults = {
        "id": id,
        "text": prose(600),
        "url": "https://a.test/page",
        "int_score": 3,
        "dump": "crawl-1",
        "shard": "s1",
        "landed_at": LANDED_AT,
    }
    return defaults | overrides


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = BRONZE
) -> DataFrame:
    """Build a DataFrame from the rows, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Return the raw rows that pass the quality gate, with their cleaned text."""
    return gate(make_df(spark, rows)).accepted


def write_parquet_file(path: Path | str, rows: Iterable[dict], schema=BRONZE) -> str:
    """Write the rows to a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = to_arrow_schema(schema) if isinstance(schema, StructType) else schema
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)
    return str(path)


def write_empty_tables(data_dir: Path) -> str:
    """Write an empty Parquet file for each input table."""
    for name, schema in (SCHEMAS | {OFF_SCHEMA: DRIFTED_SCHEMA}).items():
        write_parquet_file(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables, sampling low-cardinality values to produce ties and duplicates."""
    rng = random.Random(seed)
    tables = {
        "bronze_docs": [_random_raw_row(rng, EDGE_CASE_SHARDS) for _ in range(500)]
        + [
            make_document("only-good", shard="turns-bad"),
            make_document(None, shard="turns-good"),
        ],
        "bronze_incoming": [
            _random_raw_row(rng, [*EDGE_CASE_SHARDS[4:], "new"]) for _ in range(150)
        ]
        + [
            make_document(None, shard="turns-bad"),
            make_document("now-good", shard="turns-good"),
        ],
        OFF_SCHEMA: [_random_drifted_row(rng) for _ in range(150)],
        "dead_letters": [_random_dead_letter(rng) for _ in range(300)],
        "audit_log": [_random_audit_record(rng) for _ in range(90)],
        "score_revisions": [_random_revision(rng) for _ in range(200)],
    }
    for name, rows in tables.items():
        rows += rng.sample(rows, len(rows) // 10)
        for part in range(3):
            path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_parquet_file(path, rows[part::3], SCHEMAS.get(name, DRIFTED_SCHEMA))
    write_parquet_file(
        data_dir / "lake_objects.parquet",
        _random_object_listing(rng),
        SCHEMAS["lake_objects"],
    )
    return str(data_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    midnight = datetime(2026, 1, 26, tzinfo=UTC) + timedelta(
        days=rng.choice([0, 1, 3, 4, 41])
    )
    return midnight + timedelta(microseconds=rng.choice([-1, 0, 1, 7_200_000_000]))


def _random_id(rng: random.Random, known: int = 120) -> str | None:
    return rng.choice(
        [None, "", "hot", "hot", *(f"d{rng.randrange(known)}" for _ in range(8))]
    )


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.35:
        edge_cases = [
            None,
            "",
            "   ",
            "x" * 200,
            "x" * 201,
            f" {'x' * 200} ",
            "x" * 200 + "\n",
        ]
        return rng.choice(
            [*edge_cases, "\U0001f600" * 200, "\u00a0" * 201, "x" + " " * 300 + "x"]
        )
    tokens = [
        "ra",
        "Ra",
        "wulm,",
        "日本語",
        "e\u0301",
        "～",
        "\U0001f600",
        "a\u00a0b",
        "\u2028",
    ]
    separators = [" ", " ", " ", "  ", "\t", "\r\n", "\x0b", "\x0c "]
    vocabulary = [*rng.sample(tokens, 4), f"w{rng.randrange(150)}"]
    n_words = rng.choice([20, 70, 150, 300, 1500])
    return "".join(
        rng.choice(separators) + rng.choice(vocabulary) for _ in range(n_words)
    )


def _random_raw_row(rng: random.Random, shards: list[str]) -> dict:
    edge_case_urls = [
        None,
        "",
        "a/b",
        "file:///x",
        "a.test/x/y",
        "https://u@Ex.test:80/x",
        "http://null",
    ]
    hosts = ["big.test", "～.test", "\U0001f600.test", f"h{rng.randrange(90)}.test"]
    return {
        "id": _random_id(rng),
        "text": _random_text(rng),
        "url": rng.choice(
            [rng.choice(edge_case_urls), *(f"https://{host}/p" for host in hosts)]
        ),
        "int_score": rng.choice([None, -1, 6, 2**62, 0, 1, 2, 3, 3, 3, 4, 4, 5, 5]),
        "score": rng.choice([None, float("nan"), 2.5]),
        "language": rng.choice(
            ["en", "en", "en", "EN", "", None, f"l{rng.randrange(15)}"]
        ),
        "language_score": rng.choice([None, 0.5]),
        "token_count": rng.choice([None, 0, rng.randrange(2000), rng.randrange(2000)]),
        "dump": rng.choice(
            [None, "", "～", "\U0001f600", *(f"c{n}" for n in range(6))]
        ),
        "crawled_at": rng.choice(
            [
                None,
                datetime(1969, 12, 31, 23, tzinfo=UTC),
                _random_timestamp(rng),
                _random_timestamp(rng),
            ]
        ),
        "shard": rng.choice(shards),
        "landed_at": _random_timestamp(rng),
    }


def _random_drifted_row(rng: random.Random) -> dict:
    numeric_strings = [
        "3",
        " 4\x0b",
        "+2",
        "-0",
        "0" * 30 + "3",
        "5\n",
        str(2**63),
        str(-(2**63)),
    ]
    return _random_raw_row(rng, ["007", "drifted"]) | {
        "id": rng.choice([None, -1, 2**63 - 1, rng.randrange(40)]),
        "int_score": rng.choice(
            [*numeric_strings, None, "", "3.0", "1e0", "３", "\u00a03", "- 1", "3L"]
        ),
        "score": rng.choice([None, float("nan"), 0.1]),
        "crawled_at": rng.choice([None, date(1969, 12, 31), date(2025, 11, 2)]),
        "response": rng.choice([None, {"mime_type": "text/html", "http_status": None}]),
        "tags": rng.choice([None, [], ["news"]]),
    }


def _random_dead_letter(rng: random.Random) -> dict:
    return _random_raw_row(rng, ["old"]) | {
        "id": _random_id(rng, known=200),
        "run_id": rng.choice([1, 1, 1, -3, *range(50, 66)]),
        "rejection_reason": "any",
        "rejected_at": _random_timestamp(rng),
    }


def _random_audit_record(rng: random.Random) -> dict:
    invalid_timestamps = [
        "",
        "2026-02-30T00:00:00",
        "2026-01-27T24:00:00",
        "2026-01-27T10:00:60",
        "2026-01-27 10:00:00",
        "2026-01-27T10:00:00.5",
        "2026-01-27T10:00:00Z",
        "2026-01-27T10:00:00\n",
    ]
    valid_timestamp = _random_timestamp(rng).replace(tzinfo=None).isoformat()
    return {
        "run_id": rng.randrange(60),
        "job_name": rng.choice(["a", "b"]),
        "execution_timestamp": (
            valid_timestamp if rng.random() < 0.75 else rng.choice(invalid_timestamps)
        ),
        "env_mode": rng.choice(["PROD", "prod", "DEV"]),
        "records_processed_clean": rng.choice([0, 0, 9, 99, 4_000_000_000_000]),
        "records_rejected_dlq": rng.choice([0, 0, 1, 2, 15, 9_000_000_000]),
        "status": "SUCCESS",
    }


def _random_revision(rng: random.Random) -> dict:
    return {
        "id": _random_id(rng, known=220),
        "int_score": rng.choice([None, -1, 6, 0, 3, 3, 4, 5]),
        "scored_at": rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
    }


def _random_object_listing(rng: random.Random) -> list[dict]:
    prefixes = [
        "",
        "/",
        "a/",
        "A/",
        "a//",
        "silver/\U0001f600/",
        "x.parquet/",
        "line\nbreak/",
    ]
    filenames = [
        "f.parquet",
        "g.parquet",
        "_f.parquet",
        ".parquet",
        "f.PARQUET",
        "f.parquet.crc",
        "",
    ]
    sizes = [0, 1, 2**27 - 1, 2**27, 2**40]
    return [
        {
            "object_path": prefix + filename,
            "size_bytes": rng.choice(sizes),
            "created_at": _random_timestamp(rng),
        }
        for prefix in prefixes
        for filename in filenames
    ]
