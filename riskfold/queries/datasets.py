"""Queries that union train and test, split them by segment and export model input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators.duplicates import with_group_key
from riskfold.operators.features import nan_as_null, union_train_test, with_model_inputs
from riskfold.operators.ordering import with_row_index
from riskfold.plans.datasets import (
    read_data_files,
    write_data_files,
    write_heldout_sets,
    write_segments,
)
from riskfold.plans.validation import DEFAULT_SEED, Validation, prepare_fold_rows
from riskfold.queries.populations import read_train, read_test
from riskfold.queries.sql_parts import (
    ATTRIBUTES_SQL,
    COMPANIES_SQL,
    TRAIN_SQL,
    expand_template,
    round_inputs_sql,
    group_folds_sql,
)
from riskfold.schema import ATTRIBUTES, FIN, FIN_INPUTS, LABEL, RECORD_ID, RECORD_KEY
from riskfold.session import map_jobs
from riskfold.sources.storage import new_temp_path


def stack_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union train and test, adding a consecutive ``row_no`` within each split."""
    splits = read_train(spark, sf_dir), read_test(spark, sf_dir)
    indexed_dfs = map_jobs(
        spark, lambda df: with_row_index(df, [RECORD_ID], "row_no"), splits
    )
    return nan_as_null(
        union_train_test(*indexed_dfs).selectExpr(
            *RECORD_KEY, "row_no", *ATTRIBUTES, LABEL
        )
    )


def split_segments(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each segment separately and return its record count and default rate."""
    output_dir = output or new_temp_path(spark, "segments")
    return write_segments(
        read_train(spark, sf_dir), read_test(spark, sf_dir), output_dir
    )


def export_dataset_fin(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ``fin`` segment's model inputs as CSV files and read them back."""
    output_dir = output or new_temp_path(spark, "dataset")
    train_df = with_model_inputs(read_train(spark, sf_dir, FIN), FIN_INPUTS)
    test_df = with_model_inputs(read_test(spark, sf_dir, FIN), FIN_INPUTS)
    write_data_files(train_df, test_df, FIN_INPUTS, output_dir)
    return read_data_files(spark, output_dir, FIN_INPUTS)


def export_heldout_sets(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the rounded inputs of each fold model's held-out set for the ``fin`` segment."""
    validation = Validation()
    train_df = with_model_inputs(
        with_group_key(read_train(spark, sf_dir, FIN)), FIN_INPUTS
    )
    folds_df = prepare_fold_rows(train_df, FIN_INPUTS, validation.splitter)
    output_dir = output or new_temp_path(spark, "heldout-sets")
    return write_heldout_sets(
        folds_df, FIN_INPUTS, validation.seeds(DEFAULT_SEED), output_dir
    )


STACK_TRAIN_TEST_SQL = f"""
SELECT test_flg, record_id,
    row_number() OVER (PARTITION BY test_flg ORDER BY record_id) - 1 AS row_no,
    {ATTRIBUTES_SQL}, default_12m
FROM {COMPANIES_SQL}
"""

SPLIT_SEGMENTS_SQL = f"""
SELECT test_flg, segment, count(*) AS records, sum(default_12m)::BIGINT AS defaults,
    defaults / records AS default_rate
FROM {COMPANIES_SQL} GROUP BY test_flg, segment
"""

EXPORT_DATASET_FIN_SQL = f"""
SELECT test_flg, record_id, {expand_template("@", FIN_INPUTS)}, default_12m AS target
FROM {COMPANIES_SQL} WHERE segment = 'fin'
"""

EXPORT_HELDOUT_SETS_SQL = f"""
SELECT record_id, unnest([45657, 45667, 45677]) AS seed, fold, {expand_template("@", FIN_INPUTS)}
FROM {round_inputs_sql(group_folds_sql(TRAIN_SQL, "segment"))} WHERE segment = 'fin'
"""
