"""DuckDB SQL fragments shared by the queries' ``_SQL`` constants."""

BRONZE_COLUMNS = (
    "id, text, url, int_score, score, language, language_score, token_count, dump, "
    "timezone('UTC', crawled_at) AS crawled_at, shard, timezone('UTC', landed_at) AS landed_at"
)

BOTH_BATCHES = """(
    SELECT 'bronze_docs' AS batch, * FROM bronze_docs
    UNION ALL SELECT 'bronze_incoming', * FROM bronze_incoming)"""

BATCH_NAMES = "(VALUES ('bronze_docs'), ('bronze_incoming')) batches(batch)"

BRONZE_AFTER_DELIVERY = """(
    SELECT * FROM bronze_docs WHERE shard NOT IN (SELECT shard FROM bronze_incoming)
    UNION ALL SELECT * FROM bronze_incoming)"""

LATEST_REVISIONS = """(
    SELECT id, int_score AS revised_score, true AS revised FROM score_revisions
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY scored_at DESC NULLS LAST, int_score DESC NULLS LAST) = 1)"""

DRIFT_METRICS = """
    count(*) FILTER (ok) AS documents,
    coalesce(avg(int_score) FILTER (ok), 0) AS avg_quality,
    coalesce(avg(chars) FILTER (ok), 0) AS avg_char_length"""

MEETS_THRESHOLDS = "(avg_quality >= 2.5 AND avg_char_length >= 500)"


def with_validation_columns(table: str = "bronze_docs") -> str:
    """Return a subquery adding ``cleaned_text``, ``chars``, ``tokens``, ``domain`` and ``ok``."""
    return rf"""(
    SELECT *,
        regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text,
        length(cleaned_text) AS chars,
        len(string_split(cleaned_text, ' ')) AS tokens,
        string_split(url, '/')[3] AS domain,
        coalesce(id IS NOT NULL AND chars > 200 AND int_score BETWEEN 0 AND 5, false) AS ok
    FROM {table})"""


def silver(table: str = "bronze_docs") -> str:
    """Return a subquery selecting the valid rows of :func:`with_validation_columns`."""
    return f"(SELECT * FROM {with_validation_columns(table)} WHERE ok)"


def gold(table: str = "bronze_docs") -> str:
    """Return a subquery aggregating a raw table's valid rows into the domain profile."""
    return f"""(
    SELECT domain, count(*) AS total_documents, avg(tokens) AS avg_tokens_per_doc,
        avg(int_score) AS avg_educational_score
    FROM {silver(table)} GROUP BY domain HAVING count(*) >= 2)"""


def is_healthy(table: str = "bronze_docs") -> str:
    """Return a subquery checking whether a raw table meets both drift thresholds."""
    return f"(SELECT {MEETS_THRESHOLDS} FROM (SELECT {DRIFT_METRICS} FROM {with_validation_columns(table)}))"
