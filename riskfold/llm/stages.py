"""Run a pipeline of corpus stages, checkpointing each one so an interrupted run can resume."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from riskfold.llm.corpus import write_settings
from riskfold.sources.storage import (
    write_json_if_absent,
    read_json,
    scratch_folder,
    write_if_absent,
)

# Takes the Spark session, the documents and the directory containing the auxiliary tables.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUTS_FILE = "inputs.json"


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, tables: str, output_dir: str
) -> DataFrame:
    """Run each stage on the previous stage's Parquet output and return the final table.

    Outputs are written atomically to ``output_dir`` as ``1-<name>``, ``2-<name>`` and so on.
    Stages whose output already exists are skipped. A stage's intermediate tables are deleted as
    soon as it finishes.
    """
    spark = docs.sparkSession
    for stage_number, (name, stage) in enumerate(stages, start=1):
        path = posixpath.join(output_dir, f"{stage_number}-{name}")
        with scratch_folder(spark, name):
            write_if_absent(spark, path, partial(_write_stage, stage, docs, tables))
        docs = spark.read.parquet(path)
    return docs


def validate_or_record_inputs(
    spark: SparkSession, output_dir: str, inputs: Mapping[str, DataFrame]
) -> None:
    """Record input checksums in ``output_dir``, or raise if they differ from a previous run's.

    Each input is scanned once. Checksums are independent of row order and partitioning.
    """
    path = posixpath.join(output_dir, _INPUTS_FILE)
    checksums = {name: _checksum(df) for name, df in inputs.items()}
    write_json_if_absent(spark, checksums, path)
    if changed := {
        name for name, _ in checksums.items() ^ read_json(spark, path).items()
    }:
        raise ValueError(
            f"{output_dir} holds a run on other rows of {sorted(changed)}."
        )


def _write_stage(stage: Stage, docs: DataFrame, tables: str, path: str) -> None:
    result = stage(docs.sparkSession, docs, tables)
    with write_settings(docs.sparkSession):
        result.write.parquet(path)


def _checksum(df: DataFrame) -> str:
    row_hash = xxhash64(to_json(struct("*"), {"timeZone": "UTC"})).cast(
        "decimal(28, 0)"
    )
    row_count, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count} rows, hash sum {hash_sum or 0}"
