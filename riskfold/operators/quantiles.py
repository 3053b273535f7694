"""Exact and approximate quantiles of many columns at once.

Spark's exact ``percentile`` collects all distinct values of a column in one task. The exact
quantiles here shuffle only per-bucket counts. A histogram locates the bucket for each target rank,
and the next scan subdivides only those buckets, until the rank is a bucket's minimum or maximum.
Each scan narrows the search by orders of magnitude, and ties make it converge sooner. Once few
values remain, each gets its own bucket, which resolves all remaining ranks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, posexplode
from pyspark.sql.types import ArrayType

from riskfold.functions.numeric import double_array_sql, numeric_array
from riskfold.schema import DOUBLE, INT, LONG, make_schema
from riskfold.sources.tables import create_small_df

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

# The first histogram is log-scaled, so it needs no prior statistics. The logarithm of a finite
# double is below 710, which bounds the bucket count and gives infinities their own buckets.
# Missing values are counted in a separate bucket above all others.
_LOG_BUCKET_SQL = (
    "floor(coalesce(sign(value) * least(log1p(abs(value)), 711), 712) * 32)"
)

# Bucket budget for each subsequent scan, divided among the remaining search ranges.
_BUCKETS_PER_SCAN = 2**21
_MIN_BUCKETS_PER_RANGE = 256

# Shuffling this many buckets is cheap compared with the scan that counts them.
_SMALL_BUCKET_COUNT = 2**18

# Allow for skew: a bucket containing a target rank may be this many times the average size.
_SKEW_FACTOR = 4

_SEARCH_RANGE_SCHEMA = make_schema(
    span=INT,
    column_no=INT,
    ranks=ArrayType(LONG),
    first_rank=LONG,
    band=LONG,
    low=DOUBLE,
    high=DOUBLE,
    size=LONG,
)

# Cap the number of sketches per column, because a single task merges them all.
_MAX_SKETCHES = 8192

# Maps a column's value count to its target ranks.
RankSelector = Callable[[int], Sequence[int]]


class QuantileEstimate(NamedTuple):
    """A column's exact non-missing count (``present``) and its approximate quantiles."""

    present: int
    quantiles: list[float | None]


@dataclass
class OrderStatistics:
    """A column's value count, missing count (``gaps``) and values at selected 0-based ranks."""

    count: int = 0
    at_rank: dict[int, float] = field(default_factory=dict)
    gaps: int = 0

    def filled(
        self, fill_value: float | None, rank_selector: RankSelector
    ) -> OrderStatistics:
        """Return the statistics after imputing ``fill_value``; larger values move up in rank."""
        if fill_value is None:
            return self
        by_rank = defaultdict(lambda: math.inf, self.at_rank | {-1: -math.inf})
        ranks = rank_selector(self.count + self.gaps)
        values = [
            max(by_rank[max(rank - self.gaps, -1)], min(fill_value, by_rank[rank]))
            for rank in ranks
        ]
        return OrderStatistics(self.count + self.gaps, dict(zip(ranks, values)))

    def quantile(self, level: Fraction) -> float | None:
        """Return the linearly interpolated value at position ``level * (count - 1)``."""
        if not self.count:
            return None
        position = level * (self.count - 1)
        low = self.at_rank[math.floor(position)]
        high = self.at_rank[math.ceil(position)]
        return (
            low
            if low == high or math.isinf(low)
            else low + float(position % 1) * (high - low)
        )


class _SearchRange(NamedTuple):
    """A range of ``size`` values in one column that contains unresolved target ranks."""

    column_no: int
    ranks: Sequence[int]
    first_rank: int = 0
    band: int | None = None
    low: float = -math.inf
    high: float = math.inf
    size: int = 0


def evenly_spaced_levels(points: int) -> list[Fraction]:
    """Return ``points`` evenly spaced quantile levels from 0 to 1."""
    return [Fraction(point, points - 1) for point in range(points)]


def compute_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction],
    rank_error: float = 0.0,
) -> dict[str, list[float | None]]:
    """Compute quantiles of each column's non-missing values, or ``None`` if it has none.

    Results are exact by default. A positive ``rank_error`` enables a single-scan approximation.
    """
    if rank_error:
        estimates = approximate_quantiles(rows, columns, levels, rank_error)
        return {name: estimate.quantiles for name, estimate in estimates.items()}
    stats = compute_order_statistics(
        rows, dict.fromkeys(columns, interpolation_ranks(levels))
    )
    return {name: [stats[name].quantile(level) for level in levels] for name in columns}


def interpolation_ranks(levels: Sequence[Fraction]) -> RankSelector:
    """Return a selector for the ranks needed to interpolate the quantiles at ``levels``."""

    def select_ranks(count: int) -> list[int]:
        positions = [level * (count - 1) for level in levels if count]
        return [*map(math.floor, positions), *map(math.ceil, positions)]

    return select_ranks


def compute_bin_edges(
    rows: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Compute exact upper edges of ``bins`` equal-frequency bins per column, omitting the last.

    A value's bin index is the number of edges strictly below it, so equal values share a bin.
    """

    def select_edge_ranks(count: int) -> list[int]:
        return [(count * bin_no - 1) // bins for bin_no in range(1, bins) if count]

    return {
        name: [stats.at_rank[rank] for rank in select_edge_ranks(stats.count)]
        for name, stats in compute_order_statistics(
            rows, dict.fromkeys(columns, select_edge_ranks)
        ).items()
    }


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction],
    rank_error: float,
) -> dict[str, QuantileEstimate]:
    """Estimate quantiles in a single scan, with a relative rank error of at most ``rank_error``."""
    # Reserve half of the error budget for merging the per-task sketches.
    sketch_sql = f"percentile_approx(value, {double_array_sql(levels)}, {math.ceil(2 / rank_error)})"
    summary_df = (
        _unpivot_columns(rows.coalesce(_MAX_SKETCHES), columns)
        .where("value IS NOT NULL")
        .groupBy("column_no")
        .agg(F.count("*"), expr(sketch_sql))
    )
    estimates = {
        columns[i]: QuantileEstimate(count, values)
        for i, count, values in summary_df.collect()
    }
    return {
        name: estimates.get(name, QuantileEstimate(0, [None] * len(levels)))
        for name in columns
    }


def compute_order_statistics(
    rows: DataFrame,
    rank_selectors: Mapping[str, RankSelector],
    also_filled: bool = False,
) -> dict[str, OrderStatistics]:
    """Find each column's values at the ranks ``rank_selectors[column](non_missing_count)``.

    ``also_filled`` adds the ranks required by :meth:`OrderStatistics.filled`. ``rows`` is scanned
    several times, so it should be a materialized table or a cheap view of one.
    """
    if not (columns := list(rank_selectors)):
        return {}
    values = _unpivot_columns(rows, columns).withColumn("band", expr(_LOG_BUCKET_SQL))
    all_stats = [OrderStatistics() for _ in columns]
    search_ranges: list[_SearchRange] = []
    for column_no, buckets in _collect_buckets_by_range(
        _histogram(values, "column_no", "band")
    ):
        row_count, buckets, stats = (
            int(buckets["count"].sum()),
            buckets.dropna(),
            all_stats[column_no],
        )
        stats.count = int(buckets["count"].sum())
        stats.gaps = row_count - stats.count
        rank_selector = rank_selectors[columns[column_no]]
        imputed_ranks = rank_selector(row_count) if also_filled else []
        ranks = {
            *rank_selector(stats.count),
            *imputed_ranks,
            *(rank - stats.gaps for rank in imputed_ranks),
        }
        full_range = _SearchRange(
            column_no, sorted(rank for rank in ranks if 0 <= rank < stats.count)
        )
        search_ranges += _narrow_search_range(
            full_range, buckets.assign(end=buckets["count"].cumsum()), all_stats
        )
    while search_ranges:
        search_ranges = [
            subrange
            for range_no, buckets in _collect_buckets_by_range(
                _find_target_buckets(values, search_ranges)
            )
            for subrange in _narrow_search_range(
                search_ranges[range_no], buckets, all_stats
            )
        ]
    return dict(zip(columns, all_stats))


def _unpivot_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(posexplode(numeric_array(columns)).alias("column_no", "value"))


def _histogram(values: DataFrame, span: str, cell: str) -> DataFrame:
    return values.groupBy(expr(f"{span} AS span"), expr(f"{cell} AS cell")).agg(
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_target_buckets(values: DataFrame, spans: Sequence[_SearchRange]) -> DataFrame:
    """Split the search ranges into buckets and keep those that contain a target rank.

    ``end`` is the bucket's exclusive upper rank.
    """
    range_rows = [(range_no, *span) for range_no, span in enumerate(spans)]
    ranges_df = broadcast(
        create_small_df(values.sparkSession, range_rows, _SEARCH_RANGE_SCHEMA)
    )
    in_range_df = values.join(ranges_df, ["column_no", "band"]).where(
        "value BETWEEN low AND high"
    )
    return (
        _histogram(in_range_df, "span", _bucket_sql(spans))
        .join(ranges_df.select("span", "ranks", "first_rank"), "span")
        .withColumn(
            "end",
            expr("first_rank + sum(count) OVER (PARTITION BY span ORDER BY cell)"),
        )
        .where("exists(ranks, rank -> rank >= `end` - count AND rank < `end`)")
    )


def _bucket_sql(spans: Sequence[_SearchRange]) -> str:
    """Build the SQL expression for a value's bucket within its search range.

    Buckets are only as fine as needed to leave few enough values to resolve in one more scan.
    """
    remaining_count = sum(span.size for span in spans)
    if remaining_count <= _SMALL_BUCKET_COUNT:
        return "value"
    required_buckets = (
        _SKEW_FACTOR
        * sum(span.size * len(span.ranks) for span in spans)
        // _SMALL_BUCKET_COUNT
    )
    max_buckets = max(_BUCKETS_PER_SCAN // len(spans), _MIN_BUCKETS_PER_RANGE)
    num_buckets = min(
        max(required_buckets, _SMALL_BUCKET_COUNT // len(spans)), max_buckets
    )
    return f"floor((value - low) / (high - low) * {num_buckets})"


def _collect_buckets_by_range(
    buckets_df: DataFrame,
) -> Iterable[tuple[int, pd.DataFrame]]:
    """Collect buckets to the driver in ascending order, grouped by search range.

    The result is small: at most one row per log-scale bucket, or one per target rank.
    """
    return buckets_df.toArrow().to_pandas().sort_values("cell").groupby("span")


def _narrow_search_range(
    span: _SearchRange, buckets: pd.DataFrame, found: list[OrderStatistics]
) -> Iterator[_SearchRange]:
    """Record the ranks that ``buckets`` resolve in ``found``, and yield subranges for the rest."""
    bucket_ids, lows, highs, ends = (
        buckets[name].tolist() for name in ("cell", "low", "high", "end")
    )
    starts = (buckets["end"] - buckets["count"]).tolist()
    at_rank = found[span.column_no].at_rank
    unresolved_ranks = defaultdict(list)
    for rank, idx in zip(span.ranks, np.searchsorted(ends, span.ranks, side="right")):
        if rank == starts[idx] or lows[idx] == highs[idx]:
            at_rank[rank] = lows[idx]
        elif rank == ends[idx] - 1:
            at_rank[rank] = highs[idx]
        else:
            unresolved_ranks[idx].append(rank)
    for idx, ranks in unresolved_ranks.items():
        log_bucket = bucket_ids[idx] if span.band is None else span.band
        size = ends[idx] - starts[idx]
        yield _SearchRange(
            span.column_no, ranks, starts[idx], log_bucket, lows[idx], highs[idx], size
        )
