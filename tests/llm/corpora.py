"""Small test corpora. All texts and defects are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corpuslake.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two\twords\n",
    "no break spaces ÄÖÜ Straße 漢字 \U0001f600 é nul\x00byte",
    "x" * 5000,
    "ha " * 400,
    "line one\n\nline one\n \n \nline one\r\n#*$%&|<> <|endoftext|>  it's\n",
]

# Column names for collision tests: operator outputs, temporary columns and unrelated names.
CONFLICTING_COLUMNS = "doc variant node digest rate size score kept start _measured _own_doc _hits a.b".split()


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def numbered(texts: list[str | None]) -> list[tuple[int, str | None]]:
    """Pair each text with a unique random id. Ids are unordered and may be negative."""
    ids = random.Random(0).sample(range(-10, 10 * len(texts)), len(texts))
    return list(zip(ids, texts, strict=True))


def make_repetitive_corpus() -> list[tuple[int, str | None]]:
    """Generate edge cases, duplicates, shared passages, periodic texts and one very long text."""
    passage = prose(1, 45)
    line = prose(2, 16)
    original = prose(3, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 40,
        original.replace(" ", "\n  "),
        "ha " * 390,
    ]
    texts += [replace_random_words(original, seed, 3) for seed in range(20)]
    texts += [
        f"{prose(100 + n, n)} {passage} {prose(200 + n, 40 - n)}" for n in range(40)
    ]
    texts += [
        f"{prose(300 + n % 50, 30)} {line} {prose(400 + n, 30)}" for n in range(70)
    ]
    texts += [prose(seed, 400, vocabulary=2) for seed in range(4)]
    return numbered([*texts, f"{prose(4, 110_000)} {passage} {prose(4, 60)}"])


def make_df(
    spark: SparkSession, docs: list[tuple], schema: str = "doc_id bigint, text string"
):
    """Create a DataFrame from ``docs`` with at most three partitions."""
    return create_literal_df(spark, docs, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in :data:`CONFLICTING_COLUMNS`, using its name as the value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
