"""Shared query helpers for reading company tables, loading saved models and configuring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.functions.decisions import in_segment
from riskfold.models.saved import SavedModels
from riskfold.operators.features import union_train_test
from riskfold.plans.config import RunConfig
from riskfold.sources.storage import new_temp_path
from riskfold.sources.tables import read_table, table_path


def read_train(
    spark: SparkSession, sf_dir: str, segment: str | None = None
) -> DataFrame:
    """Read the labelled training records, optionally filtered to one segment."""
    return _read_companies(spark, sf_dir, "train_companies", segment)


def read_test(
    spark: SparkSession, sf_dir: str, segment: str | None = None
) -> DataFrame:
    """Read the test records to be scored, optionally filtered to one segment."""
    return _read_companies(spark, sf_dir, "test_companies", segment)


def read_train_test(
    spark: SparkSession, sf_dir: str, segment: str | None = None
) -> DataFrame:
    """Read the union of train and test, with ``test_flg`` identifying the split."""
    return union_train_test(
        read_train(spark, sf_dir, segment), read_test(spark, sf_dir, segment)
    )


def load_saved_models(spark: SparkSession, sf_dir: str) -> SavedModels:
    """Load the saved fold models for both segments."""
    return SavedModels(read_table(spark, sf_dir, "model_trees"))


def with_standard_tables(
    spark: SparkSession, sf_dir: str, config: RunConfig, output: str | None = None
) -> RunConfig:
    """Return ``config`` set to read the train and test tables and write runs under ``output``."""
    dataset_config = {
        "train_path": table_path(sf_dir, "train_companies"),
        "test_path": table_path(sf_dir, "test_companies"),
        "format": "parquet",
    }
    return config.override(
        {"dataset": dataset_config, "work_dir": output or new_temp_path(spark, "runs")}
    )


def _read_companies(
    spark: SparkSession, sf_dir: str, table: str, segment: str | None
) -> DataFrame:
    companies_df = read_table(spark, sf_dir, table)
    return companies_df if segment is None else companies_df.filter(in_segment(segment))
