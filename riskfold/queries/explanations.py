"""Queries that explain the saved fold models' scores using exact Shapley (SHAP) values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.models.explanations import (
    dependence,
    estimate_mean_attributions,
    rank_inputs,
    strongest_interactions,
    top_reasons,
)
from riskfold.plans.checkpoints import attribute_heldout
from riskfold.queries.populations import load_saved_models, read_test
from riskfold.sources.tables import read_table, ensure_parallelism


def explain_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each held-out row's margin into feature attributions using its fold model."""
    return attribute_heldout(
        _read_heldout_sets(spark, sf_dir), load_saved_models(spark, sf_dir)
    )


def attribution_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each segment's features by mean absolute attribution."""
    return rank_inputs(
        _read_heldout_sets(spark, sf_dir), load_saved_models(spark, sf_dir)
    )


def approx_attribution_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each feature's mean absolute attribution using the minimum required sample size."""
    return estimate_mean_attributions(
        _read_heldout_sets(spark, sf_dir), load_saved_models(spark, sf_dir)
    )


def attribution_dependence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise how each feature's attribution varies with its value, using up to 20 bins."""
    return dependence(
        _read_heldout_sets(spark, sf_dir), load_saved_models(spark, sf_dir)
    )


def dependence_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each feature, find the other feature that its attribution depends on most."""
    return strongest_interactions(
        _read_heldout_sets(spark, sf_dir), load_saved_models(spark, sf_dir)
    )


def top_risk_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three features that increase each test company's score the most."""
    return top_reasons(
        ensure_parallelism(read_test(spark, sf_dir)), load_saved_models(spark, sf_dir)
    )


def _read_heldout_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "heldout_sets")
