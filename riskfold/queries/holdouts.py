"""Queries that evaluate past runs from their holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskfold.functions.decisions import DEFAULT_CUTOFF, lookup_cutoff
from riskfold.operators.classification import (
    class_report,
    confusion_counts,
    decision_metrics,
    sweep_cutoffs,
)
from riskfold.operators.metrics import rank_by_auc
from riskfold.plans.config import PRESETS
from riskfold.queries.sql_parts import grouped_auc_sql, present
from riskfold.schema import LABEL
from riskfold.sources.tables import read_table

RUN_CUTOFFS = {name: config.validation.cutoff for name, config in PRESETS.items()}

_BY_RUN = ["run_name"]


def holdout_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's confusion matrix and classification metrics at its configured cutoff."""
    return decision_metrics(_compute_confusion_counts(spark, sf_dir))


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's precision, recall, F1 and support, per class and averaged."""
    return class_report(_compute_confusion_counts(spark, sf_dir), _BY_RUN)


def rank_runs_by_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank runs by ROC AUC, which is independent of the cutoff."""
    ranked_df = rank_by_auc(
        _read_holdout_scores(spark, sf_dir).withColumn("weight", lit(1.0)), _BY_RUN
    )
    return ranked_df.selectExpr(
        "run_name", "records AS scored", "defaults", "auc", "auc_rank"
    )


def cutoff_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's balanced accuracy at 1000 cutoffs up to 0.5 and flag the best cutoff."""
    return sweep_cutoffs(_read_holdout_scores(spark, sf_dir), _BY_RUN)


def _read_holdout_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "holdout_scores").withColumnRenamed(LABEL, "label")


def _compute_confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    cutoff = lookup_cutoff("run_name", RUN_CUTOFFS, otherwise=DEFAULT_CUTOFF)
    return confusion_counts(_read_holdout_scores(spark, sf_dir), _BY_RUN, cutoff)


_PREDICTIONS_SQL = f"""(
    SELECT run_name, default_12m AS label, coalesce({present("score")} > CASE run_name
        WHEN 'boost_fin' THEN 0.05 WHEN 'boost_no_fin' THEN 0.1015 ELSE 0.06 END::DOUBLE,
        false)::INT AS predict
    FROM holdout_scores
)"""

HOLDOUT_METRICS_SQL = f"""
SELECT run_name,
    count(*) FILTER (label = 1 AND predict = 1) AS tp,
    count(*) FILTER (label = 0 AND predict = 1) AS fp,
    count(*) FILTER (label = 0 AND predict = 0) AS tn,
    count(*) FILTER (label = 1 AND predict = 0) AS fn,
    (tp + tn) / count(*) AS accuracy,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
    if(count(DISTINCT label) = 2, balanced_accuracy, NULL) AS roc_auc,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM {_PREDICTIONS_SQL} GROUP BY run_name
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT run_name, class, count(*) FILTER (label = class) AS support,
        count(*) FILTER (label = class AND predict = class) AS hits,
        hits / greatest(count(*) FILTER (predict = class), 1) AS p,
        hits / greatest(support, 1) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM {_PREDICTIONS_SQL}) GROUP BY run_name, class
)
SELECT run_name, class::VARCHAR AS entry, p AS "precision", r AS recall, f AS f1, support
FROM classes
UNION ALL
SELECT run_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_name
UNION ALL
SELECT run_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY run_name
"""

_VALID_SCORES_SQL = "(SELECT *, 1 AS weight FROM holdout_scores WHERE NOT isnan(score))"

RANK_RUNS_BY_AUC_SQL = f"""
SELECT run_name, scored, defaults, auc,
    if(auc IS NULL, NULL, rank() OVER (ORDER BY auc DESC NULLS LAST))::INT AS auc_rank
FROM (
    SELECT run_name, count(*) FILTER (NOT isnan(score)) AS scored,
        count(*) FILTER (NOT isnan(score) AND default_12m = 1) AS defaults
    FROM holdout_scores GROUP BY run_name
) LEFT JOIN {grouped_auc_sql(_VALID_SCORES_SQL, "run_name")} USING (run_name)
"""

CUTOFF_SWEEP_SQL = f"""
WITH counts AS (
    SELECT run_name, step::INT AS step, step / 2000 AS cutoff,
        count(*) FILTER (default_12m = 1) AS positives,
        count(*) FILTER (default_12m = 0) AS negatives,
        count(*) FILTER (default_12m = 1 AND {present("score")} > step / 2000) AS tp,
        count(*) FILTER (default_12m = 0 AND {present("score")} > step / 2000) AS fp
    FROM (SELECT *, unnest(range(1, 1001)) AS step FROM holdout_scores) GROUP BY run_name, step
)
SELECT run_name, step, cutoff, tp, fp,
    (tp / nullif(positives, 0) + 1 - fp / nullif(negatives, 0)) / 2 AS balanced_accuracy,
    balanced_accuracy IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY run_name ORDER BY tp * negatives - fp * positives DESC, step
    ) AS is_best
FROM counts
"""
