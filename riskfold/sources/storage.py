"""Utilities for the cluster's shared folder and for small files on any Hadoop file system.

Results are never deleted or overwritten. Each is written to a new path, and a partially written
result is never visible under its final name.
"""

from __future__ import annotations

import json
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskfold.session import map_jobs

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_conf_lock = threading.RLock()
_scratch_folder: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    with _conf_lock:
        sc = spark.sparkContext
        folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
        if folder:
            return folder
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskfold-"))
        return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs and retries."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared folder."""
    return posixpath.join(get_shared_folder(spark), generate_unique_name(purpose))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several new tables concurrently, each to ``<folder>/<name>``."""

    def write(name: str) -> DataFrame:
        return write_table(tables[name], posixpath.join(folder, name))

    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, map_jobs(spark, write, tables)))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table, allowing column pruning and predicate pushdown."""
    folder = _scratch_folder.get() or get_shared_folder(df.sparkSession)
    return write_table(df, posixpath.join(folder, generate_unique_name(purpose)))


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Redirect this thread's :func:`materialize` output to a temporary folder, deleted on exit.

    Any data needed afterwards must be written elsewhere before the block ends.
    """
    folder = new_temp_path(spark, purpose)
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs, hadoop_path = _locate(spark, folder)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    spark = df.sparkSession
    with _conf_lock:
        folder = get_shared_folder(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


class RollingCheckpoint:
    """Keeps only the latest checkpoint of a loop. It deletes only checkpoints that it wrote."""

    def __init__(self) -> None:
        self._written: tuple[Any, Any] | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``. DataFrames returned by earlier calls become unreadable."""
        checkpointed_df = checkpoint(df)
        self._remove()
        folder = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._written = _locate(df.sparkSession, folder)
        return checkpointed_df

    def __enter__(self) -> RollingCheckpoint:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove()

    def _remove(self) -> None:
        if self._written:
            fs, hadoop_path = self._written
            fs.delete(hadoop_path, True)
            self._written = None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], Any]
) -> None:
    """Atomically create ``path``, which must not already exist.

    ``write_fn`` receives a hidden sibling staging path, which is renamed once the write completes.
    """
    fs, final_path = _locate(spark, path)
    if fs.exists(final_path):
        raise FileExistsError(path)
    staging_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), generate_unique_name("_draft")
    )
    write_fn(staging_path)
    if not fs.rename(_locate(spark, staging_path)[1], final_path):
        raise OSError(f"Could not rename {staging_path} to {path}.")


def write_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], Any]
) -> None:
    """Call :func:`write_atomically` unless ``path`` exists, making job retries idempotent."""
    if not exists(spark, path):
        write_atomically(spark, path, write_fn)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_text(spark, path))


def write_json(
    spark: SparkSession, document: Any, path: str, indent: int | None = 2
) -> None:
    """Write ``document`` as a new JSON file."""
    write_text(
        spark, json.dumps(document, indent=indent, ensure_ascii=False) + "\n", path
    )


def write_text(spark: SparkSession, content: str, path: str) -> None:
    """Write a new, small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def write_json_if_absent(spark: SparkSession, document: Any, path: str) -> None:
    """Atomically write ``document`` as JSON, unless an earlier attempt already created ``path``."""
    write_if_absent(spark, path, partial(write_json, spark, document))


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
