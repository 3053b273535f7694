"""Aggregate per-fold model scores into averaged predictions and cross-validation metrics.

*Fold scores* have one row per record and model, with the columns ``record_id``, ``repeat_no``,
``fold`` and ``score``. Duplicate rows are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnan,
    isnotnull,
    lit,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from riskfold.functions.decisions import predict, segment_cutoff
from riskfold.functions.numeric import number
from riskfold.operators.metrics import Metric, roc_auc
from riskfold.schema import LABEL, RECORD_ID

# Fold number reserved for metrics pooled across all folds.
POOLED_FOLD = 0

METRIC_DECIMALS = 5

# Means are rounded to this many decimals wherever they are compared for equality.
MEAN_DECIMALS = 9


def average_scores(
    scores: DataFrame, by: Sequence[str], score_cols: Sequence[str] = ("score",)
) -> DataFrame:
    """Return the number of ``models`` and the mean of each score column per record (``by``).

    Missing scores are ignored. This is a single aggregation with one state entry per model, so it
    also supports streaming. Entries are summed in model order to make the means deterministic.
    """
    entry = when(
        number(score_cols[0]).isNotNull(), struct("repeat_no", "fold", *score_cols)
    )
    mean_exprs = [
        f"try_divide(aggregate(entries.{name}, 0D, (sum, one) -> sum + one), size(entries)) {name}"
        for name in score_cols
    ]
    return (
        scores.groupBy(*by)
        .agg(sort_array(collect_set(entry)).alias("entries"))
        .selectExpr(*by, "size(entries) AS models", *mean_exprs)
    )


def average_repeats(scores: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Average the out-of-fold ``score`` per record and fold, rounding so that equal means tie."""
    means_df = average_scores(scores, [RECORD_ID, "fold", *passthrough_cols]).drop(
        "models"
    )
    return means_df.withColumn("score", F.round("score", MEAN_DECIMALS))


def decide_from_scores(scores: DataFrame) -> DataFrame:
    """Apply the segment cutoff to the rounded mean score of each record (``id``) and segment."""
    return (
        average_scores(scores, [RECORD_ID, "segment"])
        .withColumnRenamed(RECORD_ID, "id")
        .withColumn("score", F.round("score", MEAN_DECIMALS))
        .withColumn("predict", predict(segment_cutoff()))
    )


def join_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join non-missing scores to their ``label``, ``weight`` and ``in_mask`` columns."""
    outcomes_df = labels.select(
        RECORD_ID,
        col(LABEL).alias("label"),
        coalesce(number("weight"), lit(1.0)).alias("weight"),
        col("in_mask").eqNullSafe(True).alias("in_mask"),
    )
    return scores.filter(isnotnull("score") & ~isnan("score")).join(
        outcomes_df, RECORD_ID
    )


def mask_scores(scored: DataFrame, mask: Column) -> DataFrame:
    """Set scores outside ``mask`` to null, so metrics skip those rows but keep their groups."""
    return scored.withColumn("score", when(mask, col("score")))


def compute_fold_metrics(
    scored: DataFrame, by: Sequence[str], metric: Metric = roc_auc, pooled: bool = False
) -> DataFrame:
    """Compute the rounded ``metric`` per ``by`` and fold; ``pooled`` adds all folds as fold 0."""
    if pooled:
        scored = scored.withColumn("fold", explode(array("fold", lit(POOLED_FOLD))))
    return metric(scored, [*by, "fold"]).withColumn(
        "metric", F.round("metric", METRIC_DECIMALS)
    )


def summarize_folds(fold_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate pooled :func:`compute_fold_metrics` output into one row per ``by`` group.

    ``folds`` counts the folds with a non-null metric, ``metric_avg`` is their unrounded mean and
    ``folds_std`` their rounded population standard deviation. ``metric_full`` is the pooled
    metric, and ``fold_metrics`` lists each fold with its metric.
    """
    is_single_fold = col("fold") != POOLED_FOLD
    fold_metric = when(is_single_fold, col("metric"))
    return fold_metrics.groupBy(*by).agg(
        count(fold_metric).cast("int").alias("folds"),
        avg(fold_metric).alias("metric_avg"),
        F.max(when(~is_single_fold, col("metric"))).alias("metric_full"),
        F.round(stddev_pop(fold_metric), METRIC_DECIMALS).alias("folds_std"),
        sort_array(collect_list(when(is_single_fold, struct("fold", "metric")))).alias(
            "fold_metrics"
        ),
    )
