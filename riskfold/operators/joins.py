"""Join per-key lookup tables to DataFrames with skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    struct,
    when,
    xxhash64,
)

# Maximum number of rows to broadcast. The rows are narrow, so the default is tens of megabytes.
BROADCAST_ROWS_CONF = "spark.riskfold.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000


def skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: str, key_sizes: DataFrame
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must be materialised and unique on ``key``.

    A lookup table within the broadcast limit of n rows is broadcast in full. Otherwise only the
    hot keys are broadcast: those with over 1/n of the rows, so there are fewer than n. Hot-key rows
    are salted by ``row_id`` and all other rows use a shuffle join, so no task is overloaded.

    ``key_sizes`` has the columns ``key`` and ``size``. It is only evaluated above the limit.
    """
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    )
    if lookup_df.count() <= broadcast_limit:
        return df.join(broadcast(lookup_df), key, "left")

    value_cols = [name for name in lookup_df.columns if name != key]
    (total_rows,) = key_sizes.agg(F.sum("size")).first()
    hot_keys_df = key_sizes.filter(col("size") > total_rows // broadcast_limit).select(
        key
    )
    hot_df = lookup_df.join(broadcast(hot_keys_df), key).select(
        key, struct(*value_cols).alias("_hot")
    )
    cold_df = lookup_df.select(
        xxhash64(key).alias("_route"), key, struct(*value_cols).alias("_cold")
    )
    salt = when(isnull("_hot"), xxhash64(key)).otherwise(xxhash64(row_id))
    return (
        df.join(broadcast(hot_df), key, "left")
        .withColumn("_route", salt)
        .join(cold_df, ["_route", key], "left")
        .withColumns({name: coalesce("_hot", "_cold")[name] for name in value_cols})
        .drop("_route", "_hot", "_cold")
    )
