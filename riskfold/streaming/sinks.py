"""Streaming table sinks. Both recover from a restart without losing or duplicating rows.

Each table is stored in one folder, with its data in ``rows`` and the stream's checkpoint in
``progress``. Restarting the same stream on the same folder resumes from that checkpoint.
"""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from riskfold.schema import LONG
from riskfold.sources.storage import exists, list_folder, write_atomically
from riskfold.sources.tables import read_parquet, create_small_df

# Duplicates are detected no matter how late they arrive, so state never expires and must be stored
# off-heap. These defaults apply to a stream unless the session already sets them.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BATCH_COLUMN = "_batch"

_conf_lock = threading.Lock()


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet sink with exactly-once semantics."""

    folder: str

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or keep running at an interval such as "1 minute"."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", _rows_path(self.folder)
        )
        return _start_query(
            stream_df.sparkSession, writer, self.folder, trigger_interval
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return the rows of all committed batches."""
        return _read_rows(spark, _rows_path(self.folder), schema)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read upsert sink for streaming aggregations, with one current row per ``key``.

    Each batch appends only its changed keys, tagged with the batch ID, and readers select the
    latest row per key. Upsert cost therefore scales with the changes rather than the table size,
    and replay after a restart is idempotent: it writes the same rows with the same batch ID.

    Every ``compact_every`` batches the current rows are compacted into a new generation, so reads
    do not slow down over time. Only the latest generation is read; older ones can be deleted.
    """

    folder: str
    key: Sequence[str]
    compact_every: int = 100

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or keep running at an interval such as "1 minute"."""
        writer = stream_df.writeStream.outputMode("update").foreachBatch(self.upsert)
        return _start_query(
            stream_df.sparkSession, writer, self.folder, trigger_interval
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write the rows of ``updates_df`` as the latest version of their keys."""
        spark = updates_df.sparkSession
        generation_path = _rows_path(
            self.folder, f"{batch_id // self.compact_every:09}"
        )
        if batch_id >= self.compact_every and not exists(spark, generation_path):
            snapshot_df = _with_batch_no(
                self.read(spark, updates_df.schema), batch_id - 1
            )
            write_atomically(spark, generation_path, snapshot_df.write.parquet)
        _with_batch_no(updates_df, batch_id).write.mode("append").parquet(
            generation_path
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return the latest row for each key."""
        latest_path = _rows_path(
            self.folder, *list_folder(spark, _rows_path(self.folder))[-1:]
        )
        versions_df = _read_rows(
            spark, latest_path, StructType([*schema, StructField(_BATCH_COLUMN, LONG)])
        )
        value_columns = [name for name in schema.names if name not in self.key]
        latest_values = [
            max_by(name, _BATCH_COLUMN).alias(name) for name in value_columns
        ]
        return versions_df.groupBy(*self.key).agg(*latest_values).select(*schema.names)


def process_available(
    stream_df: DataFrame, table: AppendTable | UpsertTable
) -> DataFrame:
    """Write all available stream data to ``table`` and return the table's rows."""
    table.start(stream_df).awaitTermination()
    return table.read(stream_df.sparkSession, stream_df.schema)


def _rows_path(folder: str, *subpaths: str) -> str:
    return posixpath.join(folder, "rows", *subpaths)


def _read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not exists(spark, path):
        return create_small_df(spark, [], schema)
    return read_parquet(spark, path, schema)


def _with_batch_no(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("long"))


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", posixpath.join(folder, "progress"))
    with _conf_lock:
        # A query copies the session config on start, so the defaults can be unset right afterwards.
        unset_keys = [
            key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_CONF[key])
            return writer.trigger(**trigger).start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
