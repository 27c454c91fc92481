"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.runtime import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "rank",
    "count",
    "node",
    "size",
    "digest",
    "body",
    "spans",
    "draw",
    "origin",
    "rate",
    "copies",
    "statistics",
    "others",
    "block",
    "a.dotted name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Ünï\x00code 字 🙂\xa0x",
    "tab\tand  two  spaces \n",
    "x" * 3000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate words from random syllables. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def reference_xxhash64(*values: bytes | None) -> int:
    """Compute Spark's ``xxhash64`` of encoded values, unsigned. Each hash seeds the next, and nulls are skipped."""
    state = 42
    for value in values:
        state = state if value is None else xxhash.xxh64_intdigest(value, state)
    return state


def create_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows with optional trailing language and source fields."""
    padded_rows = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    document_rows = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_literal_df(spark, document_rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def with_edge_case_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    """Return the rows followed by edge-case texts, null ids, a duplicate row and a duplicate id with different text."""
    rows = list(rows)
    null_id_rows = [(None, generate_text(7001, 30)), (None, None)]
    return [
        *rows,
        *enumerate(EDGE_CASE_TEXTS, 9000),
        *null_id_rows,
        rows[0],
        (rows[1][0], generate_text(7002, 25)),
    ]


def with_conflicting_columns(documents_df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMNS``, with that name as its value."""
    return documents_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan starts a Python worker."""
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )
