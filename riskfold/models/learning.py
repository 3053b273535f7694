"""Learner and model interfaces used by validation, plus shared training helpers.

A learner receives a training DataFrame, with ``record_id``, ``label``, ``fit_weight``, ``kicked``
and ``is_holdout`` alongside the input features, and several :class:`Fit` objects at once. This
lets it prepare the data once for all folds and seeds. That preparation must never be based on
excluded (``kicked``) or holdout rows.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskfold.schema import RECORD_ID

# A row's role in a fit: unused, used for training, or used for early stopping.
UNUSED, FITTED, WATCHED = 0, 1, 2

# Approximate partition size once the training data reaches millions of rows.
ROWS_PER_PARTITION = 250_000
MIN_ROWS_TO_PARALLELIZE = 6_000

# Below this row count, scoring is cheaper than deserializing a large model in a second task.
_MIN_ROWS_FOR_PARALLEL_SCORING = 60_000

# Target number of partitions per core, summed over all concurrent fits.
_PARTITIONS_PER_CORE = 6


@dataclass(frozen=True, eq=False)
class Fit:
    """Specification of one model fit, including its training and early-stopping row filters.

    ``folds`` is the total number of folds in the validation, so it is unchanged when a run resumes.
    """

    seed: int
    fold: int
    learns_from: Column
    stops_on: Column
    folds: int = 1


class Model(Protocol):
    """A fitted model, including its preprocessing of missing and infinite inputs."""

    inputs: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array with one element per class. Supports streaming input."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by :meth:`save`."""


class Learner(Protocol):
    """A training algorithm and its hyperparameters."""

    def fit_all(
        self,
        df: DataFrame,
        inputs: Sequence[str],
        specs: Sequence[Fit],
        num_classes: int = 2,
    ) -> Iterator[tuple[Fit, Model]]:
        """Yield each spec with its fitted model as soon as that fit completes."""


def derive_seed(seed: int, index: int) -> int:
    """Deterministically derive an independent seed from ``seed`` and ``index``."""
    return random.Random(f"{seed}/{index}").getrandbits(31)


def role_in(fit: Fit) -> Column:
    """Return each row's role: ``WATCHED`` (early stopping), ``FITTED`` (training) or ``UNUSED``."""
    is_train = fit.learns_from & (col("fit_weight") > 0)
    return (
        when(fit.stops_on, WATCHED)
        .when(is_train, FITTED)
        .otherwise(UNUSED)
        .cast("tinyint")
    )


def learning_partitions(num_rows: int, min_rows: int) -> int:
    """Return the partition count for ``num_rows`` training rows, which is 1 below ``min_rows``.

    Small tables get few partitions because a fit consists of many short jobs.
    """
    return max(math.isqrt(num_rows // min_rows), num_rows // ROWS_PER_PARTITION) + 1


def repartition_for_training(
    df: DataFrame, min_rows: int = MIN_ROWS_TO_PARALLELIZE
) -> DataFrame:
    """Repartition and sort by record ID so that the row layout is deterministic.

    MLlib samples rows per partition, so a fit is only reproducible with a fixed layout.
    """
    num_partitions = learning_partitions(df.count(), min_rows)
    return df.repartition(num_partitions, RECORD_ID).sortWithinPartitions(RECORD_ID)


def num_scoring_partitions(df: DataFrame) -> int:
    """Return the partition count for scoring, kept low as each task deserializes the full model."""
    return learning_partitions(df.count(), _MIN_ROWS_FOR_PARALLEL_SCORING)


def max_concurrent_fits(train_df: DataFrame, limit: int) -> int:
    """Return how many fits to run concurrently on ``train_df``, capped at ``limit``.

    Each fit caches a working copy of the data. Once the cores are saturated, extra copies only
    evict each other from memory. A second fit still uses the idle time between jobs of the first.
    """
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(train_df.rdd.getNumPartitions(), 1)
    return min(limit, max(2, _PARTITIONS_PER_CORE * num_cores // num_partitions))
