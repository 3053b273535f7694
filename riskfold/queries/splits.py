"""Holdout splits and cross-validation folds for the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from riskfold.functions.decisions import segment
from riskfold.operators.duplicates import with_group_key
from riskfold.operators.settings import count_fold_rows, with_settings
from riskfold.operators.splits import (
    HOLDOUT_FRACTION,
    GroupFolds,
    StratifiedFolds,
    with_holdout,
    with_stable_holdout,
)
from riskfold.plans.validation import DEFAULT_SEED
from riskfold.queries.populations import read_train
from riskfold.queries.sql_parts import TRAIN_SQL, present, group_folds_sql
from riskfold.schema import LABEL, OUTCOME, RECORD_ID
from riskfold.sources.tables import read_table

UNKNOWN_OUTCOME = -1


def stratified_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly hold out exactly 20% of the training set, preserving the overall default rate."""
    return with_holdout(_read_labels(spark, sf_dir), HOLDOUT_FRACTION, DEFAULT_SEED)


def approx_stratified_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out about 20% of each class, keeping assignments stable as the training set grows."""
    return with_stable_holdout(
        _read_labels(spark, sf_dir), HOLDOUT_FRACTION, DEFAULT_SEED
    )


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign records to five shuffled folds, stratified by the default label."""
    return StratifiedFolds().assign(_read_labels(spark, sf_dir))


def stratified_folds_by_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign records to five shuffled folds, stratified by outcome class (including unknown)."""
    train_df = read_train(spark, sf_dir).join(
        _read_row_settings(spark, sf_dir), RECORD_ID, "left"
    )
    strata_df = train_df.select(
        RECORD_ID, coalesce(OUTCOME, lit(UNKNOWN_OUTCOME)).alias("stratum")
    )
    return StratifiedFolds(stratum="stratum").assign(strata_df)


def group_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign records to five size-balanced folds, keeping each company within a single fold."""
    folds_df = GroupFolds().assign(with_group_key(read_train(spark, sf_dir)))
    return folds_df.select(RECORD_ID, "group_size", "fold")


def fold_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the held-out, excluded (``kicked``) and training rows per segment and fold."""
    train_df = with_group_key(read_train(spark, sf_dir)).withColumn(
        "segment", segment()
    )
    folds_df = GroupFolds(within=["segment"]).assign(train_df)
    return count_fold_rows(
        with_settings(folds_df, _read_row_settings(spark, sf_dir)), ["segment"]
    )


def _read_row_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "row_settings")


def _read_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_train(spark, sf_dir).select(RECORD_ID, LABEL)


GROUP_FOLDS_SQL = (
    f"SELECT record_id, group_size, fold FROM {group_folds_sql(TRAIN_SQL, '1')}"
)

FOLD_COUNTS_SQL = f"""
WITH own AS (
    SELECT segment, fold, count(*) AS records, sum(default_12m) AS defaults,
        count(*) FILTER (kicked) AS kicks,
        sum(if(kicked, 0, coalesce({present("fit_weight")}, {present("score_weight")}, 1)))
            AS weight
    FROM {group_folds_sql(TRAIN_SQL, "segment")} LEFT JOIN row_settings USING (record_id)
    GROUP BY segment, fold
)
SELECT segment, fold, records AS heldout_rows, defaults::BIGINT AS heldout_defaults,
    coalesce(sum(kicks) OVER rest, 0)::BIGINT AS kicked_rows,
    coalesce(sum(records - kicks) OVER rest, 0)::BIGINT AS fit_rows,
    coalesce(sum(weight) OVER rest, 0) AS fit_weight
FROM own WINDOW rest AS (
    PARTITION BY segment ORDER BY fold
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
"""
