"""Queries that evaluate past cross-validation runs from their stored out-of-fold scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskfold.operators.fold_scores import (
    METRIC_DECIMALS,
    average_repeats,
    mask_scores,
    compute_fold_metrics,
    summarize_folds,
    join_labels,
)
from riskfold.operators.metrics import approximate_roc_auc, log_loss, compute_roc_points
from riskfold.plans.config import BOOST_FIN, BOOST_NO_FIN
from riskfold.plans.reports import rebuild_run_reports
from riskfold.queries.holdouts import HOLDOUT_METRICS_SQL
from riskfold.queries.sql_parts import LABELLED_SCORES_SQL, grouped_auc_sql
from riskfold.schema import FIN, MODEL_KEY, NO_FIN, RECORD_ID
from riskfold.sources.storage import new_temp_path
from riskfold.sources.tables import read_table

_BY_REPEAT = ["segment", "repeat_no"]


def fold_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the weighted ROC AUC for each fold of each repeat."""
    metrics_df = compute_fold_metrics(_read_labelled_scores(spark, sf_dir), _BY_REPEAT)
    return metrics_df.selectExpr(*MODEL_KEY, "records", "defaults", "metric AS auc")


def fold_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the weighted log loss for each fold of each repeat."""
    metrics_df = compute_fold_metrics(
        _read_labelled_scores(spark, sf_dir), _BY_REPEAT, metric=log_loss
    )
    return metrics_df.withColumnRenamed("metric", "log_loss")


def repeat_auc_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each repeat's pooled AUC and the mean and standard deviation of its fold AUCs."""
    metrics_df = compute_fold_metrics(
        _read_labelled_scores(spark, sf_dir), _BY_REPEAT, pooled=True
    )
    mean_auc = F.round("metric_avg", METRIC_DECIMALS)
    return (
        summarize_folds(metrics_df, _BY_REPEAT)
        .withColumn("metric_avg", mean_auc)
        .drop("fold_metrics")
    )


def masked_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the AUC of the ``in_mask`` records per fold, and pooled per repeat as fold 0."""
    masked_df = mask_scores(_read_labelled_scores(spark, sf_dir), col("in_mask"))
    metrics_df = compute_fold_metrics(masked_df, _BY_REPEAT, pooled=True)
    return metrics_df.selectExpr(
        *MODEL_KEY, "records AS masked_records", "metric AS masked_auc"
    )


def averaged_fold_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the AUC of repeat-averaged scores per fold, and pooled per segment as fold 0."""
    mean_scores_df = average_repeats(
        read_table(spark, sf_dir, "oof_scores"), ["segment"]
    )
    labelled_df = join_labels(mean_scores_df, read_table(spark, sf_dir, "past_labels"))
    metrics_df = compute_fold_metrics(labelled_df, ["segment"], pooled=True)
    return metrics_df.selectExpr("segment", "fold", "records", "metric AS auc")


def approx_pooled_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each repeat's pooled AUC to within 0.001 without sorting the scores."""
    estimates_df = approximate_roc_auc(
        _read_labelled_scores(spark, sf_dir), _BY_REPEAT, tolerance=0.001
    )
    return estimates_df.selectExpr(*_BY_REPEAT, "records", "metric AS auc")


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each repeat's weighted ROC curve, with one point per distinct score."""
    return compute_roc_points(_read_labelled_scores(spark, sf_dir), _BY_REPEAT)


def run_report(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write reports for both gradient boosting runs from their holdout and out-of-fold scores."""
    return rebuild_run_reports(
        read_table(spark, sf_dir, "holdout_scores"),
        read_table(spark, sf_dir, "oof_scores"),
        read_table(spark, sf_dir, "past_labels"),
        segments={BOOST_FIN.name: FIN, BOOST_NO_FIN.name: NO_FIN},
        folder=output or new_temp_path(spark, "reports"),
    )


def _read_labelled_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    # Repartition by record ID so that deduplicating rewritten rows and joining the labels
    # share a single shuffle.
    scores_df = (
        read_table(spark, sf_dir, "oof_scores").repartition(RECORD_ID).distinct()
    )
    return join_labels(scores_df, read_table(spark, sf_dir, "past_labels"))


def _with_pooled_fold_sql(relation: str) -> str:
    return f"(SELECT * REPLACE (unnest([fold, 0]) AS fold) FROM {relation})"


_MODEL_KEY_SQL = "segment, repeat_no, fold"
_POOLED_SCORES_SQL = _with_pooled_fold_sql(LABELLED_SCORES_SQL)
_MEAN_SCORES_SQL = _with_pooled_fold_sql(f"""(
    SELECT segment, fold, record_id, default_12m, weight, round(avg(score), 9) AS score
    FROM {LABELLED_SCORES_SQL} GROUP BY ALL
)""")

FOLD_AUC_SQL = f"""
SELECT {_MODEL_KEY_SQL}, count(*) AS records, sum(default_12m)::BIGINT AS defaults, round(auc, 5) AS auc
FROM {LABELLED_SCORES_SQL} JOIN {grouped_auc_sql(LABELLED_SCORES_SQL, _MODEL_KEY_SQL)} USING ({_MODEL_KEY_SQL}) GROUP BY ALL
"""

FOLD_LOG_LOSS_SQL = f"""
SELECT {_MODEL_KEY_SQL}, sum(weight) AS total_weight,
    round(-sum(weight * ln(if(default_12m = 1, p, 1 - p))) / nullif(total_weight, 0), 5) AS log_loss
FROM (SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM {LABELLED_SCORES_SQL})
GROUP BY {_MODEL_KEY_SQL}
"""

REPEAT_AUC_SUMMARY_SQL = f"""
SELECT segment, repeat_no, (count(auc) FILTER (fold > 0))::INT AS folds,
    round(avg(round(auc, 5)) FILTER (fold > 0), 5) AS metric_avg,
    round(max(auc) FILTER (fold = 0), 5) AS metric_full,
    round(stddev_pop(round(auc, 5)) FILTER (fold > 0), 5) AS folds_std
FROM {grouped_auc_sql(_POOLED_SCORES_SQL, _MODEL_KEY_SQL)} GROUP BY segment, repeat_no
"""

MASKED_AUC_SQL = f"""
SELECT {_MODEL_KEY_SQL}, count(*) FILTER (in_mask) AS masked_records, round(auc, 5) AS masked_auc
FROM {_POOLED_SCORES_SQL}
LEFT JOIN {grouped_auc_sql(f"(FROM {_POOLED_SCORES_SQL} WHERE in_mask)", _MODEL_KEY_SQL)} USING ({_MODEL_KEY_SQL})
GROUP BY ALL
"""

AVERAGED_FOLD_AUC_SQL = f"""
SELECT segment, fold, count(*) AS records, round(auc, 5) AS auc
FROM {_MEAN_SCORES_SQL} JOIN {grouped_auc_sql(_MEAN_SCORES_SQL, "segment, fold")} USING (segment, fold) GROUP BY ALL
"""

ROC_CURVE_SQL = f"""
SELECT segment, repeat_no, threshold,
    sum(bad) OVER flagged / nullif(sum(bad) OVER whole, 0) AS tpr,
    sum(good) OVER flagged / nullif(sum(good) OVER whole, 0) AS fpr
FROM (
    SELECT segment, repeat_no, score AS threshold, sum(weight * default_12m) AS bad,
        sum(weight * (1 - default_12m)) AS good
    FROM {LABELLED_SCORES_SQL} GROUP BY ALL
)
WINDOW whole AS (PARTITION BY segment, repeat_no),
    flagged AS (PARTITION BY segment, repeat_no ORDER BY threshold DESC)
"""

RUN_REPORT_SQL = f"""
SELECT run_name, accuracy, balanced_accuracy, "precision", recall, f1,
    cv_score, train_score, train_score_std
FROM (VALUES ('boost_fin', 'fin'), ('boost_no_fin', 'no_fin')) AS runs(run_name, segment)
LEFT JOIN ({HOLDOUT_METRICS_SQL}) USING (run_name)
LEFT JOIN (
    SELECT segment, avg(round(auc, 5)) FILTER (fold > 0) AS cv_score,
        round(max(auc) FILTER (fold = 0), 5) AS train_score,
        round(stddev_pop(round(auc, 5)) FILTER (fold > 0), 5) AS train_score_std
    FROM {grouped_auc_sql(f"(SELECT * REPLACE (1 AS weight) FROM {_MEAN_SCORES_SQL})", "segment, fold")}
    GROUP BY segment
) USING (segment)
"""
