"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "ONE  two\x0bÉCOLE école",
    "a b \x00 \U0001d6fd",
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's, plus one with a dotted name."""
    return df.withColumns(
        dict.fromkeys([*column_names.split(), "odd.name"], lit("mine"))
    )


def generate_text(seed: int, n_words: int, vocab_size: int = 2000) -> str:
    """Generate text of two- to four-syllable words with a skewed frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) + 8 for _ in range(n_words))
    syllables = ("ka", "lo", "mi", "ne", "su", "ta", "ré", "po")
    return " ".join(
        "".join(syllables[int(digit)] for digit in f"{rank:o}") for rank in ranks
    )


def tokenize_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()
