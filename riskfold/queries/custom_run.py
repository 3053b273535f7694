"""Example training run that uses a custom implementation of every pluggable component."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expr,
    lit,
    pmod,
    stddev_pop,
    zeroifnull,
)

from riskfold.functions.hashing import random_sort_key
from riskfold.functions.numeric import number
from riskfold.functions.ratios import ratio
from riskfold.models.mllib import GenericClassifier
from riskfold.operators.duplicates import GROUP_KEY
from riskfold.operators.features import with_derived_features, with_missing_flags
from riskfold.operators.preprocessing import FittedImputer, Preprocessor
from riskfold.plans.config import Features, RunConfig
from riskfold.plans.training import train
from riskfold.plans.validation import Validation
from riskfold.queries.populations import with_standard_tables
from riskfold.schema import AGES, STAFF_RANGE, STAFF_RANGES


def with_stability(companies: DataFrame) -> DataFrame:
    """Add the age of the current address and the head's tenure as fractions of company age."""
    return companies.withColumns(
        {
            "address_stability": ratio("adr_actual_age", "ogrn_age"),
            "head_stability": ratio("head_actual_age", "ogrn_age"),
        }
    )


@dataclass(frozen=True)
class MeanImputer:
    """Imputer that fills missing values with the training mean."""

    def fit(self, train_df: DataFrame, columns: Sequence[str]) -> FittedImputer:
        means = train_df.agg(*[avg(number(name)) for name in columns]).first()
        return FittedImputer(dict(zip(columns, means)))


@dataclass(frozen=True)
class FittedStandardScaler:
    """Fitted :class:`StandardScaler` holding each column's mean and standard deviation."""

    moments: Sequence[tuple[str, float | None, float | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: (number(name) - mean) / (stddev or 1.0)
                for name, mean, stddev in self.moments
            }
        )


@dataclass(frozen=True)
class StandardScaler:
    """Scaler that standardises columns using the training mean and standard deviation."""

    def fit(self, train_df: DataFrame, columns: Sequence[str]) -> FittedStandardScaler:
        stats = train_df.agg(
            *[array(avg(name), stddev_pop(name)) for name in columns]
        ).first()
        return FittedStandardScaler(
            [(name, *moments) for name, moments in zip(columns, stats)]
        )


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encoder that maps categories to their 1-based index in ``order``, and unknown ones to 0."""

    order: Sequence[str]
    columns: Sequence[str] = ()

    def fit(self, train_df: DataFrame, columns: Sequence[str]) -> OrdinalEncoder:
        return OrdinalEncoder(self.order, columns)

    def transform(self, df: DataFrame) -> DataFrame:
        order = lit(list(self.order))
        return df.withColumns(
            {
                name: zeroifnull(array_position(order, col(name)))
                for name in self.columns
            }
        )


@dataclass(frozen=True)
class HashedFolds:
    """Hash-based splitter that keeps each company's fold assignment stable as the table grows."""

    folds: int = 5
    seed: int = 1

    def assign(self, train_df: DataFrame, label: str) -> DataFrame:
        fold = pmod(random_sort_key(self.seed, GROUP_KEY), self.folds) + 1
        return train_df.withColumn("fold", fold.cast("int"))


def brier_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the weighted mean squared error of the scores for each group."""
    weighted_mse = expr("try_divide(sum(weight * pow(score - label, 2)), sum(weight))")
    return scored.groupBy(*by).agg(weighted_mse.alias("metric"))


def build_custom_config() -> RunConfig:
    """Build a config that trains one model for all companies using the components above.

    Requires an active Spark session because it instantiates an MLlib estimator.
    """
    return RunConfig(
        name="custom",
        features=Features(
            generators=(with_missing_flags, with_derived_features, with_stability)
        ),
        preprocessor=Preprocessor(
            categorical=(STAFF_RANGE,),
            continuous=(
                *AGES,
                "address_stability",
                "head_stability",
                "r_9_a",
                "r_25_a",
                "r_26_a",
            ),
            other=("has_fin", "ul_capital_sum", "ul_founders_cnt"),
            replace_infinite=0.0,
            encoder=OrdinalEncoder(STAFF_RANGES),
            imputer=MeanImputer(),
            scaler=StandardScaler(),
        ),
        model=GenericClassifier(
            LogisticRegression(regParam=0.01, maxIter=20), treatment=()
        ),
        validation=Validation(splitter=HashedFolds(), repeats=1, metric=brier_score),
    )


def configured_train_run(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train with :func:`build_custom_config` and return train and test scores and predictions."""
    return train(
        spark, with_standard_tables(spark, sf_dir, build_custom_config(), output)
    ).predictions
