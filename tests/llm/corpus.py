"""Small synthetic test corpora and helpers for comparing results."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from riskfold.sources.tables import create_small_df

Document = tuple[int | None, str | None]

# Names that the operators also use for output or intermediate columns.
CLASHING_COLUMNS = (
    "component_id count digest document fingerprint found keep_id kept key length offset part rule"
    " row_id score sequence_id size spans toxic variant verdict"
).split()

EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "one"),
    (9005, "Twice the Same row"),
    (9005, "Twice the Same row"),
    (9006, "one id with a text"),
    (9006, "and with quite another"),
    (None, "no id at all"),
    (None, None),
    (-(2**63), "É ß İ 漢字 🙂 \x00 \x1c\x85 end "),
    (9007, "x" * 300 + " " + "x" * 299 + "y"),
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_partitioned_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that clash with operator columns."""
    df = create_small_df(spark, rows, StructType.fromDDL(schema_ddl)).repartition(3)
    extra_columns = {
        name: lit(name) for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_partitioned_df(spark, rows, "doc_id long, text string")


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text by sampling uniformly from a vocabulary that includes non-ASCII words."""
    randrange = random.Random(seed).randrange
    word_ids = (randrange(vocab_size) for _ in range(num_words))
    return " ".join(f"{'wWé'[word_id % 3]}{word_id}" for word_id in word_ids)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def collect_kept_documents(filtered_df: DataFrame, input_df: DataFrame) -> Counter:
    """Assert that a filter preserved the schema and extra columns, and count (id, text) pairs."""
    assert filtered_df.dtypes == input_df.dtypes
    rows = filtered_df.collect()
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return Counter((row.doc_id, row.text) for row in rows)
