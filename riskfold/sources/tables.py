"""Batch and streaming readers for the standard Parquet tables, using explicit schemas."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskfold.schema import TABLE_SCHEMAS
from riskfold.sources.storage import is_file


def table_path(folder: str, name: str) -> str:
    """Return the path of the standard table ``name`` in ``folder``."""
    return posixpath.join(folder, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the standard table ``name`` from ``folder``."""
    return read_parquet(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet data from ``path``, which may be a folder or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        # The file source accepts only folders and globs, so match a single file with a glob.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, "{" + name + "}")
    return reader.parquet(path)


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert tuples to an Arrow table using the types of a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (fitted parameters, report rows) readable without Python workers."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def ensure_parallelism(df: DataFrame, *range_cols: str) -> DataFrame:
    """Repartition a scan with too few splits across all cores, before expensive per-row work.

    Uses range partitioning if ``range_cols`` are given. A large table already has more splits than
    the cluster has cores, and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return (
        df.repartitionByRange(num_cores, *range_cols)
        if range_cols
        else df.repartition(num_cores)
    )
