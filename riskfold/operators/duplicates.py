"""Deduplicate, group, index and count repeated company records.

Companies have no unique ID and are identified by their attribute values. These keys can be heavily
skewed (shell companies, for example, may share one), so groups are always reduced with
aggregations, which benefit from map-side combining, rather than window functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    max_by,
)

from riskfold.functions.hashing import fingerprint
from riskfold.functions.numeric import double_sql, number_sql, quoted
from riskfold.operators.features import nan_as_null
from riskfold.operators.joins import skew_aware_left_join
from riskfold.operators.ordering import with_row_index
from riskfold.schema import ATTRIBUTES, LABEL, RECORD_ID, STAFF_RANGE, STAFF_RANGES
from riskfold.sources.storage import materialize

GROUP_KEY = "group_key"

# Sentinel substituted for missing numeric values in group keys.
MISSING_KEY_SENTINEL = -1.0

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a 0.8% standard error.
_SKETCH_BITS = 14


def deduplicate_keep_last(
    df: DataFrame, key_cols: Sequence[str] = ATTRIBUTES, order_col: str = RECORD_ID
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the row with the highest ``order_col``.

    Null and NaN are treated as equal to each other and distinct from every number.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    last_values = [max_by(quoted(name), order_col).alias(name) for name in value_cols]
    deduplicated_df = nan_as_null(df).groupBy(*map(quoted, key_cols)).agg(*last_values)
    return deduplicated_df.selectExpr(*map(quoted, df.columns))


def with_group_key(
    df: DataFrame,
    key_cols: Sequence[str] = ATTRIBUTES,
    fill_value: float = MISSING_KEY_SENTINEL,
) -> DataFrame:
    """Add ``group_key``, a hash of ``key_cols`` shared by duplicate rows.

    Missing numbers are hashed as ``fill_value``. Pass NaN to keep them distinct from real values.
    """
    return df.withColumn(GROUP_KEY, fingerprint(_sort_key(df, key_cols, fill_value)))


def with_group_size(df: DataFrame, key_cols: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Add ``group_size``, the number of rows with the same values in ``key_cols``."""
    keyed_df = with_group_key(df, key_cols)
    sizes_df = keyed_df.groupBy(GROUP_KEY).agg(count("*").alias("size"))
    sizes_df = materialize(sizes_df.filter("size > 1"), "group-sizes")
    joined_df = skew_aware_left_join(
        keyed_df, sizes_df, GROUP_KEY, RECORD_ID, key_sizes=sizes_df
    )
    return joined_df.withColumn("group_size", coalesce("size", lit(1))).drop(
        GROUP_KEY, "size"
    )


def with_group_id(
    df: DataFrame,
    key_cols: Sequence[str] = ATTRIBUTES,
    output_col: str = "duplicates_group",
) -> DataFrame:
    """Add a consecutive, zero-based group ID, assigned in ascending order of ``key_cols``.

    This sorts the distinct keys. When only equality matters, as in fold assignment, use
    :func:`with_group_key` to avoid the shuffle.
    """
    groups_df = df.groupBy(_sort_key(df, key_cols).alias("profile")).agg(
        count("*").alias("size")
    )
    keyed_df = groups_df.withColumn(GROUP_KEY, fingerprint(col("profile")))
    indexed_df = with_row_index(keyed_df, ["profile"], output_col, drop=["profile"])
    return skew_aware_left_join(
        with_group_key(df, key_cols),
        indexed_df.select(GROUP_KEY, output_col),
        key=GROUP_KEY,
        row_id=RECORD_ID,
        key_sizes=indexed_df,
    ).drop(GROUP_KEY)


def summarize_groups(
    train_df: DataFrame, key_cols: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return each group's first and last record ID, size, default count and mixed-label flag."""
    grouped = with_group_key(train_df, key_cols).groupBy(
        f"{GROUP_KEY}.high", f"{GROUP_KEY}.low"
    )
    return grouped.agg(
        F.min(RECORD_ID).alias("first_record_id"),
        F.max(RECORD_ID).alias("last_record_id"),
        count("*").alias("records"),
        count_if(col(LABEL) == 1).alias("defaults"),
        (F.min(LABEL) != F.max(LABEL)).alias("mixed_labels"),
    ).drop("high", "low")


def approx_count_companies(
    df: DataFrame, by: Sequence[str], key_cols: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the exact record count and approximate distinct company count per ``by`` group."""
    sketch = hll_sketch_agg(f"{GROUP_KEY}.high", _SKETCH_BITS)
    return (
        with_group_key(df, key_cols)
        .groupBy(*by)
        .agg(
            count("*").alias("records"), hll_sketch_estimate(sketch).alias("companies")
        )
    )


def _sort_key(
    df: DataFrame, key_cols: Sequence[str], fill_value: float = MISSING_KEY_SENTINEL
) -> Column:
    """Build a null-free struct of ``key_cols`` that defines group equality and sort order."""
    dtypes = dict(df.dtypes)
    field_exprs = []
    for name in key_cols:
        if dtypes[name] == "string":
            field_exprs += [_text_rank_sql(name), f"coalesce({quoted(name)}, '')"]
        else:
            # Adding zero normalises -0.0 to 0.0.
            field_exprs.append(
                f"coalesce({number_sql(name)} + 0, {double_sql(fill_value)})"
            )
    return expr(f"struct({', '.join(field_exprs)})")


def _text_rank_sql(name: str) -> str:
    """Return SQL that ranks nulls first, then valid staff ranges by size, then other strings."""
    known_values = STAFF_RANGES if name == STAFF_RANGE else ()
    cases = [
        f"WHEN {quoted(name)} = '{value}' THEN {rank}"
        for rank, value in enumerate(known_values, 1)
    ]
    return f"CASE WHEN {quoted(name)} IS NULL THEN 0 {' '.join(cases)} ELSE {len(known_values) + 1} END"
