"""Holdout and fold splits, deterministic for a seed regardless of row order or partitioning."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, struct
from pyspark.sql.types import ArrayType

from riskfold.functions.hashing import random_sort_key, uniform_draw
from riskfold.operators.duplicates import GROUP_KEY
from riskfold.operators.joins import skew_aware_left_join
from riskfold.operators.ordering import with_row_index
from riskfold.schema import INT, LABEL, LONG, RECORD_ID, make_schema
from riskfold.sources.tables import create_small_df

HOLDOUT_FRACTION = 0.2
MAX_CLASSES = 1_000

_FOLD_SCHEDULE_SCHEMA = make_schema(
    group_size=LONG, _start=LONG, _end=LONG, _cycle=ArrayType(INT)
)


class Splitter(Protocol):
    """Interface for assigning training rows to folds."""

    def assign(self, train: DataFrame, label: str) -> DataFrame:
        """Add a 1-based ``fold`` column."""


@dataclass(frozen=True)
class StratifiedFolds:
    """Shuffled folds whose sizes differ by at most one, overall and within each stratum.

    Rows are stratified by label unless ``stratum`` names another column.
    """

    folds: int = 5
    seed: int = 1
    stratum: str | None = None

    def assign(self, train: DataFrame, label: str = LABEL) -> DataFrame:
        """Add a 1-based ``fold`` column."""
        sort_keys = [self.stratum or label, random_sort_key(self.seed, RECORD_ID)]
        indexed_df = with_row_index(train, sort_keys, "fold")
        return indexed_df.withColumn("fold", (col("fold") % self.folds + 1).cast("int"))


@dataclass(frozen=True)
class GroupFolds:
    """Balanced folds that keep all rows of a ``group`` together.

    Groups are assigned greedily to the fold with the fewest rows, largest group first, with ties
    broken by lowest record id. Each population defined by the ``within`` columns is split
    independently; a group must not span populations.

    Although the greedy rule is sequential, equal-sized groups are assigned round-robin. The
    schedule can therefore be computed from the distinct group sizes alone (at most sqrt(2n) for n
    rows), and each group looks up its fold by its position in the sort order.
    """

    folds: int = 5
    group: str = GROUP_KEY
    within: Sequence[str] = ()

    def assign(self, train: DataFrame, label: str = LABEL) -> DataFrame:
        """Add ``group_size`` and a 1-based ``fold`` column. ``label`` is ignored."""
        # Wrap the group in a struct to make the join key null-safe.
        keyed_df = train.withColumn("_group", struct(self.group))
        groups_df = keyed_df.groupBy(*self.within, "_group").agg(
            F.count("*").alias("group_size"), F.min(RECORD_ID).alias("_first")
        )
        ranked_df = with_row_index(
            groups_df, [*self.within, desc("group_size"), "_first"], "_place"
        )
        assignments_df = (
            ranked_df.join(broadcast(self._turns(ranked_df)), "group_size")
            .filter("_place >= _start AND _place < _end")
            .selectExpr(
                "_group",
                "group_size",
                "_cycle[(_place - _start) % size(_cycle)] AS fold",
            )
        )
        sizes_df = ranked_df.withColumnRenamed("group_size", "size")
        return skew_aware_left_join(
            keyed_df, assignments_df, "_group", RECORD_ID, sizes_df
        ).drop("_group")

    def _turns(self, ranked_df: DataFrame) -> DataFrame:
        """Build the schedule that maps ranges of group positions to round-robin fold cycles."""
        size_counts_df = ranked_df.groupBy(*self.within, "group_size").agg(
            F.count("*"), F.min("_place")
        )
        fold_sizes = defaultdict(lambda: [0] * self.folds)
        schedule = []
        for *population, size, count, start in sorted(
            size_counts_df.collect(), key=lambda row: row[-1]
        ):
            for length, cycle in assign_equal_size_groups(
                fold_sizes[tuple(population)], size, count
            ):
                schedule.append(
                    (size, start, start + length, [fold + 1 for fold in cycle])
                )
                start += length
        return create_small_df(ranked_df.sparkSession, schedule, _FOLD_SCHEDULE_SCHEMA)


def assign_equal_size_groups(
    fold_sizes: list[int], size: int, count: int
) -> Iterator[tuple[int, list[int]]]:
    """Assign ``count`` groups of ``size`` rows, each to the currently smallest fold.

    Updates ``fold_sizes`` in place and yields ``(num_groups, cycle)``: that many groups are
    assigned round-robin to the folds in ``cycle``. A cycle contains only the folds with the lowest
    ``fold_size // size``, and is used until they reach the next-lowest level.
    """
    while count:
        levels = sorted({fold_size // size for fold_size in fold_sizes})
        folds_by_size = sorted(range(len(fold_sizes)), key=fold_sizes.__getitem__)
        cycle = [
            fold for fold in folds_by_size if fold_sizes[fold] // size == levels[0]
        ]
        num_groups = (
            count
            if len(levels) == 1
            else min(count, (levels[1] - levels[0]) * len(cycle))
        )
        for offset, fold in enumerate(cycle):
            fold_sizes[fold] += size * len(range(offset, num_groups, len(cycle)))
        count -= num_groups
        yield num_groups, cycle


def with_holdout(
    train: DataFrame, fraction: float, seed: int, label: str = LABEL
) -> DataFrame:
    """Flag exactly ``ceil(fraction * n)`` random rows as ``is_holdout``, stratified by label."""
    indexed_df = with_row_index(
        train, [label, random_sort_key(seed, RECORD_ID)], "_place"
    )
    classes_df = indexed_df.groupBy(label).agg(
        F.min("_place").alias("start"), F.count("*").alias("size")
    )
    class_ranges = classes_df.orderBy("start").take(MAX_CLASSES + 1)
    if len(class_ranges) > MAX_CLASSES:
        raise ValueError(
            f"{label} has more than {MAX_CLASSES} classes; is it really a label?"
        )
    quotas = allocate_holdout_quotas([row.size for row in class_ranges], fraction)
    predicates = [
        f"_place BETWEEN {row.start} AND {row.start + quota - 1}"
        for row, quota in zip(class_ranges, quotas)
    ]
    return indexed_df.withColumn(
        "is_holdout", expr(" OR ".join(predicates) or "false")
    ).drop("_place")


def allocate_holdout_quotas(class_sizes: Sequence[int], fraction: float) -> list[int]:
    """Allocate holdout rows across classes using the largest remainder method."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"The hold-out share must lie between 0 and 1, not {fraction}."
        )
    total = sum(class_sizes)
    holdout_size = math.ceil(Fraction(str(fraction)) * total)
    quotas = [holdout_size * size // total for size in class_sizes]
    by_remainder = sorted(
        range(len(class_sizes)), key=lambda i: -(holdout_size * class_sizes[i] % total)
    )
    for i in by_remainder[: holdout_size - sum(quotas)]:
        quotas[i] += 1
    return quotas


def with_stable_holdout(train: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Add ``is_holdout`` by hashing the record id, so assignments are stable as the table grows."""
    return train.withColumn("is_holdout", uniform_draw(seed, RECORD_ID) < fraction)
