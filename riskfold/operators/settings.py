"""Optional per-record training settings: weights, evaluation mask and exclusion from fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from riskfold.functions.numeric import number
from riskfold.schema import LABEL, RECORD_ID

SETTING_TYPES = {
    "fit_weight": "double",
    "score_weight": "double",
    "in_mask": "boolean",
    "kicked": "boolean",
}


def with_settings(train: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """Left-join the optional ``settings`` on record id and apply defaults for all four settings.

    ``score_weight`` is the sample weight for metrics and defaults to 1. ``fit_weight`` is the
    sample weight for fitting and defaults to ``score_weight``. ``kicked`` rows are scored but
    excluded from fitting, and ``in_mask`` rows are also evaluated as a separate subset; both flags
    default to false.
    """
    df = train if settings is None else train.join(settings, RECORD_ID, "left")
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in SETTING_TYPES.items()
        if name not in df.columns
    }
    score_weight = coalesce(number("score_weight"), lit(1.0))
    return df.withColumns(missing_columns).withColumns(
        {
            "fit_weight": coalesce(number("fit_weight"), score_weight),
            "score_weight": score_weight,
            "in_mask": col("in_mask").eqNullSafe(True),
            "kicked": col("kicked").eqNullSafe(True),
        }
    )


def count_fold_rows(
    folds_df: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Count each fold's held-out rows, and the excluded and training rows in the other folds."""
    counts_df = folds_df.groupBy(*by, "fold").agg(
        count("*").alias("heldout_rows"),
        count_if(col(label) == 1).alias("heldout_defaults"),
        expr("count_if(kicked) AS kicked_rows"),
        expr("count_if(NOT kicked) AS fit_rows"),
        expr("sum(if(kicked, 0D, fit_weight)) AS fit_weight"),
    )
    folds = sort_array(collect_list(struct(*counts_df.drop(*by).columns)))
    other_folds_sql = "filter(folds, other -> other.fold != fold)"
    other_fold_totals = {
        name: expr(
            f"aggregate({other_folds_sql}.{name}, {zero}, (total, one) -> total + one)"
        )
        for name, zero in {
            "kicked_rows": "0L",
            "fit_rows": "0L",
            "fit_weight": "0D",
        }.items()
    }
    return (
        counts_df.groupBy(*by)
        .agg(folds.alias("folds"))
        .select("*", inline("folds"))
        .withColumns(other_fold_totals)
        .drop("folds")
    )
