"""Queries that score with and inspect saved fold models, without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.models.inspection import input_importance, list_nodes
from riskfold.plans.checkpoints import (
    cross_validate_saved,
    score_companies,
    score_heldout,
)
from riskfold.queries.populations import load_saved_models, read_train, read_test
from riskfold.queries.sql_parts import (
    PREDICTION_SQL,
    TREE_NODES_SQL,
    TEST_SQL,
    TRAIN_SQL,
    expand_template,
    leaf_values_sql,
    round_inputs_sql,
    group_folds_sql,
    mean_score_sql,
)
from riskfold.schema import FIN_INPUTS, MODEL_KEY, NO_FIN_INPUTS
from riskfold.sources.storage import new_temp_path
from riskfold.sources.tables import read_table, ensure_parallelism


def score_with_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each test company's mean score and prediction from its segment's fold models."""
    return score_companies(read_test(spark, sf_dir), load_saved_models(spark, sf_dir))


def score_heldout_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each held-out row's margin and score from the model that held it out."""
    return score_heldout(
        read_table(spark, sf_dir, "heldout_sets"), load_saved_models(spark, sf_dir)
    )


def cross_validate_from_checkpoint(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute the training folds, score each with its saved models, and report the AUCs."""
    folder = output or new_temp_path(spark, "revalidation")
    return cross_validate_saved(
        read_train(spark, sf_dir), load_saved_models(spark, sf_dir), folder
    )


def staged_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's per-round log loss on current training data, flagging the best round."""
    return load_saved_models(spark, sf_dir).staged_losses(
        ensure_parallelism(read_train(spark, sf_dir))
    )


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the split count and total gain for each model and feature."""
    return input_importance(read_table(spark, sf_dir, "model_trees"))


def tree_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every node of the saved trees with its parent, depth and gain."""
    return list_nodes(read_table(spark, sf_dir, "model_trees"))


SCORE_WITH_CHECKPOINT_SQL = f"""
SELECT record_id, segment, models, score, {PREDICTION_SQL} AS predict
FROM {mean_score_sql(TEST_SQL, "record_id")}
"""

SCORE_HELDOUT_SETS_SQL = f"""
SELECT row_key.row_id, segment, repeat_no, fold, sum(leaf_value) AS margin,
    1 / (1 + exp(-margin)) AS score
FROM {leaf_values_sql("heldout_sets", "struct_pack(row_id, segment, repeat_no, fold)", MODEL_KEY)}
GROUP BY row_key, segment, repeat_no, fold
"""

_TRAIN_FOLDS_SQL = round_inputs_sql(group_folds_sql(TRAIN_SQL, "segment"))

CROSS_VALIDATE_FROM_CHECKPOINT_SQL = f"""
SELECT record_id, segment, fold, default_12m, score
FROM {mean_score_sql(_TRAIN_FOLDS_SQL, "record_id", ["segment", "fold"])}
"""

STAGED_LOG_LOSS_SQL = f"""
WITH stages AS (
    SELECT *,
        sum(leaf_value) OVER (PARTITION BY row_key, repeat_no, fold ORDER BY tree_no) AS margin
    FROM {leaf_values_sql(TRAIN_SQL, "record_id")}
)
SELECT segment, repeat_no, fold, tree_no,
    avg(ln(1 + exp(if(default_12m = 1, -margin, margin)))) AS log_loss,
    1 = row_number() OVER (
        PARTITION BY segment, repeat_no, fold ORDER BY round(log_loss, 12), tree_no
    ) AS is_best
FROM stages JOIN train_companies ON record_id = row_key
GROUP BY segment, repeat_no, fold, tree_no
"""

FEATURE_IMPORTANCE_SQL = f"""
SELECT segment, repeat_no, fold, feature, count(node_no) AS splits, coalesce(sum(gain), 0) AS gain
FROM (
    SELECT DISTINCT segment, repeat_no, fold, unnest(
        if(segment = 'fin', [{expand_template("'@'", FIN_INPUTS)}], [{expand_template("'@'", NO_FIN_INPUTS)}])
    ) AS feature
    FROM model_trees
) LEFT JOIN {TREE_NODES_SQL} USING (segment, repeat_no, fold, feature)
GROUP BY ALL
"""

TREE_LISTING_SQL = f"""
WITH RECURSIVE tree_nodes AS {TREE_NODES_SQL}, placed AS (
    SELECT *, NULL::INT AS parent_no, NULL::BOOLEAN AS is_left, 0 AS depth
    FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT child.*, parent.node_no, child.node_no = parent.left_child, parent.depth + 1
    FROM placed AS parent JOIN tree_nodes AS child USING (segment, repeat_no, fold, tree_no)
    WHERE child.node_no IN (parent.left_child, parent.right_child)
)
SELECT segment, repeat_no, fold, tree_no, node_no, parent_no, is_left, depth,
    feature, threshold, missing_left, gain, cover, leaf_value
FROM placed
"""
