"""Shared helpers for corpus operators: document columns, row keys and Arrow kernel execution."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    regexp_replace,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from riskfold.llm.text import SLICE_BYTES, slice_by_bytes
from riskfold.sources.storage import materialize

# Names of the columns returned by :func:`row_key`.
ROW_KEY = ("row_id", "variant")

# Matches runs of whitespace other than a single space, which needs no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

_MAX_DOC_ID = 2**63 - 1

# Applied while a table is written. Upstream shuffle files are not needed afterwards, and Python
# workers gain nothing from Arrow batches much larger than the slices they process.
_WRITE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def doc_id() -> Column:
    """Return the document id cast to bigint."""
    return col("doc_id").cast("long")


def doc_text() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, _WHITESPACE_PATTERN, " ")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``."""
    return docs.select(doc_id().alias("doc_id"), doc_text().alias("text"))


def row_key() -> list[Column]:
    """Return a non-null composite key that identifies a document even with a null or duplicate id.

    The key sorts by id, nulls last. Rows with the same id and text have the same key. When the id
    is present, 32 bits of the text hash are enough and reduce shuffle size.
    """
    text_hash = xxhash64(doc_text())
    variant = when(isnull(doc_id()), text_hash).otherwise(
        shiftrightunsigned(text_hash, 32)
    )
    return [
        coalesce(doc_id(), lit(_MAX_DOC_ID)).alias(ROW_KEY[0]),
        variant.alias(ROW_KEY[1]),
    ]


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row per :func:`row_key` in ``keys``, shuffling the documents only once."""
    keyed_docs = docs.select(struct("*").alias("document"), *row_key())
    matched_docs = keyed_docs.join(keys.select(*ROW_KEY), list(ROW_KEY), "left_semi")
    return matched_docs.dropDuplicates(list(ROW_KEY)).select("document.*")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from a kernel that maps a slice of texts to one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        # Python workers are reused, so release memory that Arrow still holds from earlier tasks.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [kernel(texts[span]) for span in slice_by_bytes(texts, slice_bytes)]
        )

    return arrow_udf(apply, return_type)


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into slices whose ``text`` column has a bounded size."""
    for batch in batches:
        yield from (batch[span] for span in slice_by_bytes(batch["text"], slice_bytes))


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel that returns a dict of columns to slices of ``df`` bounded by ``text`` size."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(kernel(batch))
            for batch in iter_text_slices(batches, slice_bytes)
        )

    return df.mapInArrow(apply, schema)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size value with cloudpickle, so executors need not import its class."""
    return spark.sparkContext.broadcast(_PickledValue(value))


class _PickledValue:
    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    with write_settings(df.sparkSession):
        return materialize(df, label)


@contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply session settings that reduce disk and memory use during a table write."""
    original_conf = {name: spark.conf.get(name) for name in _WRITE_CONFIG}
    try:
        for name, value in _WRITE_CONFIG.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
