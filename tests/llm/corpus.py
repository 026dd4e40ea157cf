"""Synthetic documents for testing the corpus operators."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)

# Names of the operators' internal columns, plus one that needs quoting.
CONFLICTING_NAMES = (
    "row key_id key_hash source_key digest host marks cut lines draw threshold count guess group "
    "wrapper original leads _salt a.b"
).split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``source`` and ``lang``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each of ``CONFLICTING_NAMES`` and ``extra_names``, with its name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_NAMES, *extra_names))
    )


def preserves_conflicting_columns(rows: list) -> bool:
    """Return whether the columns added by :func:`with_conflicting_columns` are unchanged."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_NAMES
    )


def words(seed: int, count: int, vocabulary: int = 100_000) -> list[str]:
    """Generate ``count`` random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(seed: int, count: int, vocabulary: int = 100_000) -> str:
    """Return the output of :func:`words` as a space-separated string."""
    return " ".join(words(seed, count, vocabulary))


def generate_language_text(alphabet: str, seed: int, count: int = 40) -> str:
    """Generate text in a synthetic language that is identifiable by its ``alphabet``."""
    rng = random.Random(f"{alphabet}{seed}")
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)
    )
