"""Distributed row numbers and running totals over a global sort order.

A plain window would sort all rows of a label, a run or the whole table in a single task. These
operators range-partition the data instead, process each partition independently, and then apply
offsets derived from one total per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from riskfold.sources.storage import checkpoint

RANGE_PARTITION_ID = "_slice"

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_range_partition_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` and add ``RANGE_PARTITION_ID``, non-decreasing in that order.

    Spark resamples the partition boundaries on every evaluation, so checkpoint the result before
    reading it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_PARTITION_ID, spark_partition_id()
    )


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``order_by``, which must have no ties.

    The result is checkpointed. Columns in ``drop`` are only used for sorting and are removed first.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .drop(*drop)
        .withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col,
        partition_offset + col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1),
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    total_cols: Mapping[str, str],
) -> DataFrame:
    """Add running totals per group, ordered by ``order_by``, which must be unique within a group.

    ``total_cols`` maps each output column to the non-negative source column it sums, including the
    current row. ``<output column>_end`` is exactly equal to the group's final running total.
    """
    running_window = (
        Window.partitionBy("_part")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = checkpoint(
        with_range_partition_id(df, *group_cols, order_by)
        .withColumn("_part", struct(*group_cols, RANGE_PARTITION_ID))
        .withColumns(
            {
                name: F.sum(source).over(running_window)
                for name, source in total_cols.items()
            }
        )
    )
    group_window = Window.partitionBy(*group_cols).orderBy(RANGE_PARTITION_ID)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        local_totals_df.groupBy("_part", *group_cols, RANGE_PARTITION_ID)
        .agg(*[F.max(name).alias(name) for name in total_cols])
        .select(
            "_part",
            struct(
                *[sum_preceding(name, group_window).alias(name) for name in total_cols]
            ).alias("_before"),
            *[
                F.sum(name).over(unbounded_window).alias(f"{name}_end")
                for name in total_cols
            ],
        )
    )
    return (
        local_totals_df.join(offsets_df, "_part")
        .withColumns({name: col("_before")[name] + col(name) for name in total_cols})
        .drop("_part", "_before", RANGE_PARTITION_ID)
    )


def sum_preceding(column: str, window: WindowSpec) -> Column:
    """Sum ``column`` over the preceding rows of an ordered window, giving 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0.0))
