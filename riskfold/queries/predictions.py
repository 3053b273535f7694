"""Queries that aggregate fold model scores into one prediction per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators.fold_scores import average_scores
from riskfold.plans.submissions import submit_scores
from riskfold.queries.sql_parts import PREDICTION_SQL, present
from riskfold.schema import LABEL, RECORD_ID
from riskfold.sources.storage import new_temp_path
from riskfold.sources.tables import read_table


def average_oof_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average each training record's out-of-fold scores across repeats and join its label."""
    mean_scores_df = average_scores(
        read_table(spark, sf_dir, "oof_scores"), [RECORD_ID, "segment"]
    )
    labels_df = read_table(spark, sf_dir, "past_labels").select(RECORD_ID, LABEL)
    return mean_scores_df.withColumnRenamed("models", "repeats").join(
        labels_df, RECORD_ID, "left"
    )


def average_test_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average each test record's scores across all folds and repeats."""
    return average_scores(
        read_table(spark, sf_dir, "test_scores"), [RECORD_ID, "segment"]
    )


def submission_from_scores(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each test record using its segment's cutoff and write the submission files."""
    output_dir = output or new_temp_path(spark, "submission")
    return submit_scores(read_table(spark, sf_dir, "test_scores"), output_dir)


def _average_scores_sql(scores_table: str) -> str:
    return f"""(
        SELECT record_id, segment, count({present("score")})::INT AS models,
            avg({present("score")}) AS score
        FROM (SELECT DISTINCT * FROM {scores_table}) GROUP BY record_id, segment
    )"""


AVERAGE_OOF_SCORES_SQL = f"""
SELECT record_id, segment, models AS repeats, score, default_12m
FROM {_average_scores_sql("oof_scores")} LEFT JOIN past_labels USING (record_id)
"""

AVERAGE_TEST_SCORES_SQL = f"SELECT * FROM {_average_scores_sql('test_scores')}"

TEST_PREDICTIONS_SQL = f"""
SELECT record_id AS id, segment, models, score, {PREDICTION_SQL} AS predict
FROM (SELECT * REPLACE (round(score, 9) AS score) FROM {_average_scores_sql("test_scores")})
"""

SUBMISSION_FROM_SCORES_SQL = (
    f"SELECT id, segment, predict FROM ({TEST_PREDICTIONS_SQL})"
)
