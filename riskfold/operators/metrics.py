"""Weighted classification metrics: ROC AUC, the ROC curve and log loss.

Each metric takes a ``scored`` DataFrame with the columns ``score``, ``label`` (0 or 1) and
``weight``, and the names of the columns to group by. Rows with a missing score are ignored, but
their groups remain in the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    struct,
    try_divide,
    when,
)

from riskfold.functions.numeric import number
from riskfold.operators.ordering import (
    RANGE_PARTITION_ID,
    with_range_partition_id,
    sum_preceding,
    with_running_totals,
)
from riskfold.sources.storage import materialize

# A metric maps scored rows and group columns to one row per group with the column ``metric``.
Metric = Callable[[DataFrame, Sequence[str]], DataFrame]

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-15

SCORE_BUCKETS = 2**16

_COUNT_COLUMNS = ("records", "defaults", "positive", "negative")


def roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC as ``metric``, with counts of scored ``records`` and ``defaults``.

    The AUC is the weighted fraction of (default, non-default) pairs in which the default scores
    higher, with ties counting half. It is null if either class has zero weight. Pairs are never
    enumerated: tied scores are aggregated, pairs within each range partition are counted with a
    running sum, and pairs across partitions are derived from the partition totals.
    """
    score_counts_df = (
        _normalize_missing_scores(scored)
        .groupBy(*by, "score")
        .agg(*_count_aggregates())
    )
    negatives_below = sum_preceding(
        "negative", Window.partitionBy(*by, RANGE_PARTITION_ID).orderBy("score")
    )
    partition_totals_df = (
        with_range_partition_id(score_counts_df, *by, "score")
        .withColumn("won", col("positive") * (negatives_below + col("negative") / 2))
        .groupBy(*by, RANGE_PARTITION_ID)
        .agg(*_sum_aggregates(*_COUNT_COLUMNS, "won"))
    )
    cross_partition_pairs = col("positive") * sum_preceding(
        "negative", Window.partitionBy(*by).orderBy(RANGE_PARTITION_ID)
    )
    return _merge_partial_aucs(
        partition_totals_df.withColumn("won", col("won") + cross_partition_pairs), by
    )


def rank_by_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ``auc`` and one-based ``auc_rank``. Tied groups share a rank.

    Groups are experiment runs, so the ranking window only processes one row per run.
    """
    rank = F.rank().over(Window.partitionBy(isnull("auc")).orderBy(desc("auc")))
    auc_df = roc_auc(scored, by).withColumnRenamed("metric", "auc")
    return auc_df.withColumn("auc_rank", when(isnotnull("auc"), rank))


def approximate_roc_auc(
    scored: DataFrame,
    by: Sequence[str],
    tolerance: float = 1e-3,
    cells: int = SCORE_BUCKETS,
) -> DataFrame:
    """Approximate :func:`roc_auc` from a score histogram, with an error of at most ``tolerance``.

    Pairs within a bucket count as ties. This is acceptable if the bucket holds a single distinct
    score, or at most a ``tolerance`` fraction of one class's weight. Other buckets are subdivided
    in another pass, so the error bound holds however tightly the scores are clustered.

    In each pass, a group's score ranges share a budget of ``cells`` buckets. Each range carries the
    cumulative weight below it, so a window never processes more than one pass's buckets.
    """
    # The first-pass bucket serves as an equi-join key for matching rows to ranges in later passes.
    initial_bucket = floor(col("score") * cells).alias("band")
    bucketed_df = _normalize_missing_scores(scored).select(
        _group_key_struct(by), "score", "label", "weight", initial_bucket
    )
    group_window = Window.partitionBy("_group")
    class_totals = {
        f"all_{class_col}": F.sum(class_col).over(group_window)
        for class_col in ("positive", "negative")
    }
    first_pass_df = _aggregate_buckets(bucketed_df, ["_group", "band"], col("band"))
    histogram_df = first_pass_df.withColumns(
        class_totals | {"start": lit(0.0), "below": lit(0.0)}
    )
    range_cols = ["_group", "band", "start", "below", *class_totals]
    needs_split = expr(f"""low < high AND positive > {tolerance} * all_positive
        AND negative > {tolerance} * all_negative""")
    negatives_below = sum_preceding(
        "negative", Window.partitionBy("_group", "start").orderBy("low")
    )
    bucket_updates = {
        "below": col("below") + negatives_below,
        "crowded": needs_split.eqNullSafe(True),
    }

    finalized_dfs = []
    while True:
        histogram_df = materialize(
            histogram_df.withColumns(bucket_updates), "score-cells"
        )
        finalized_dfs.append(histogram_df.filter("NOT crowded"))
        if histogram_df.filter("crowded").isEmpty():
            break
        parts = greatest(
            floor(cells / count("*").over(group_window)) - 1, lit(1)
        ).alias("parts")
        ranges_df = histogram_df.filter("crowded").withColumn("start", col("low"))
        candidates_df = bucketed_df.join(
            ranges_df.select(*range_cols, "high", parts), ["_group", "band"]
        )
        sub_bucket = expr("floor((score - start) / (high - start) * parts)")
        histogram_df = _aggregate_buckets(
            candidates_df.filter("score BETWEEN start AND high"), range_cols, sub_bucket
        )

    parts = reduce(DataFrame.unionByName, finalized_dfs).selectExpr(
        "_group.*", *_COUNT_COLUMNS, "positive * (below + negative / 2) AS won"
    )
    return _merge_partial_aucs(parts, by)


def compute_roc_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``tpr`` and ``fpr`` per distinct ``threshold``, flagging scores at or above it."""
    thresholds_df = (
        scored.groupBy(*by, number("score").alias("threshold"))
        .agg(
            _sum_class_weight(1).alias("positive"),
            _sum_class_weight(0).alias("negative"),
        )
        .filter(isnotnull("threshold"))
    )
    total_cols = {"caught": "positive", "false_alarms": "negative"}
    return with_running_totals(thresholds_df, by, desc("threshold"), total_cols).select(
        *by,
        "threshold",
        try_divide("caught", "caught_end").alias("tpr"),
        try_divide("false_alarms", "false_alarms_end").alias("fpr"),
    )


def log_loss(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the weighted mean log loss as ``metric``, with the scored rows' ``total_weight``."""
    clipped_score = least(
        greatest("score", lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )
    loss = -ln(when(col("label") == 1, clipped_score).otherwise(1 - clipped_score))
    return (
        _normalize_missing_scores(scored)
        .groupBy(*by)
        .agg(
            F.sum("weight").alias("total_weight"),
            try_divide(F.sum(loss * col("weight")), F.sum("weight")).alias("metric"),
        )
    )


def multiclass_log_loss(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the multiclass log loss from one row per record and class."""
    return log_loss(scored.filter("label = 1"), by)


def macro_roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the one-vs-rest ROC AUC, macro-averaged over ``class_no``."""
    return (
        roc_auc(scored, [*by, "class_no"])
        .groupBy(*by)
        .agg(avg("metric").alias("metric"))
    )


def _normalize_missing_scores(scored: DataFrame) -> DataFrame:
    """Convert NaN scores to null and set the weight of unscored rows to zero."""
    weight = when(number("score").isNull(), 0.0).otherwise(col("weight"))
    return scored.withColumns({"score": number("score"), "weight": weight})


def _group_key_struct(by: Sequence[str]) -> Column:
    """Pack the grouping columns into a struct for use as a null-safe join key."""
    return struct(lit(0).alias("_all"), *by).alias("_group")


def _sum_class_weight(label: int) -> Column:
    return expr(f"sum(if(label = {label}, weight, 0D))")


def _count_aggregates() -> list[Column]:
    return [
        count("score").alias("records"),
        expr("count_if(label = 1 AND score IS NOT NULL) AS defaults"),
        _sum_class_weight(1).alias("positive"),
        _sum_class_weight(0).alias("negative"),
    ]


def _sum_aggregates(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _aggregate_buckets(df: DataFrame, by: Sequence[str], bucket: Column) -> DataFrame:
    score_bounds = F.min("score").alias("low"), F.max("score").alias("high")
    return (
        df.groupBy(*by, bucket.alias("_cell"))
        .agg(*_count_aggregates(), *score_bounds)
        .drop("_cell")
    )


def _merge_partial_aucs(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge per-range aggregates into an AUC. ``won`` is the weight of the concordant pairs."""
    auc = try_divide(F.sum("won"), F.sum("positive") * F.sum("negative"))
    metric = when(auc > 1, 1.0).otherwise(auc).alias("metric")
    return partials_df.groupBy(*by).agg(*_sum_aggregates("records", "defaults"), metric)
