"""Tests for cross-validation: label leakage prevention and resuming interrupted runs."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import expr, lit

from riskfold.models.boosting import BoostedModel, BoostedTrees
from riskfold.operators.duplicates import with_group_key
from riskfold.operators.splits import GroupFolds
from riskfold.plans.validation import Validation, cross_validate
from riskfold.queries.populations import read_train
from riskfold.schema import NO_FIN_INPUTS
from tests.expected import assert_same_rows, records

LEARNER = BoostedTrees(learning_rate=0.3, max_rounds=10, max_depth=3, min_leaf_rows=20)
TWO_FOLD_VALIDATION = Validation(splitter=GroupFolds(2), repeats=2)
SINGLE_ROW_CHANGES = {
    "input_values": ("ogrn_age", "if(record_id = 900, 0.5, ogrn_age)"),
    "fit_weights": ("fit_weight", "if(record_id = 900, 2D, 1D)"),
    "kicked_rows": ("kicked", "kicked OR record_id = 900"),
}

run_cross_validation = partial(
    cross_validate,
    inputs=NO_FIN_INPUTS,
    learner=LEARNER,
    validation=TWO_FOLD_VALIDATION,
    seed=5,
)


@pytest.fixture(scope="module")
def train(spark, portfolio):
    train_df = with_group_key(read_train(spark, portfolio.folder))
    return train_df.withColumn("kicked", expr("record_id < 600"))


@pytest.fixture(scope="module")
def uninterrupted(train):
    return run_cross_validation(train)


def test_every_seed_scores_every_record_once_on_the_same_folds(
    portfolio, uninterrupted
):
    first_repeat, second_repeat = (
        sorted(uninterrupted.out_of_fold().filter(f"repeat_no = {repeat_no}").collect())
        for repeat_no in (1, 2)
    )
    assert uninterrupted.seeds == [5, 15]
    assert [row.record_id for row in first_repeat] == [
        row["record_id"] for row in portfolio.train
    ]
    assert [row.fold for row in first_repeat] == [row.fold for row in second_repeat]
    assert [row.score for row in first_repeat] != [row.score for row in second_repeat]


def test_held_out_and_excluded_labels_do_not_leak_into_training(train, uninterrupted):
    folds_df = uninterrupted.folded.selectExpr("record_id", "fold = 1 AS held_out")
    flipped_label = expr("if(held_out OR kicked, 1 - default_12m, default_12m)")
    flipped_run = run_cross_validation(
        train.join(folds_df, "record_id").withColumn("default_12m", flipped_label)
    )
    actual_df, expected_df = (
        run.out_of_fold().filter("fold = 1") for run in (flipped_run, uninterrupted)
    )
    assert_same_rows(actual_df.drop("label"), records(expected_df.drop("label")))


def test_restart_reuses_complete_models_and_refits_partially_saved_models(
    train, uninterrupted, tmp_path, monkeypatch
):
    original_save = BoostedModel.save

    def save_or_interrupt(model, spark, folder):
        if "seed=15" in folder:
            original_save(
                BoostedModel(model.inputs, model.trees[:1], [], []), spark, folder
            )
            raise InterruptedError
        original_save(model, spark, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BoostedModel, "save", save_or_interrupt)
        run_cross_validation(train, models_folder=str(tmp_path))

    restarted = run_cross_validation(train.repartition(3), models_folder=str(tmp_path))
    assert restarted.reused == {(5, 1), (5, 2)}
    assert_same_rows(restarted.out_of_fold(), records(uninterrupted.out_of_fold()))
    assert {row[:3] for row in restarted.model_metrics().collect()} == {
        (seed, fold, seed == 5) for seed in (5, 15) for fold in (1, 2)
    }
    with pytest.raises(ValueError, match=r"\['learner'\]"):
        run_cross_validation(train, learner=BoostedTrees(), models_folder=str(tmp_path))
    with pytest.raises(ValueError, match=r"\['folds'\]"):
        run_cross_validation(
            train.withColumn("default_12m", lit(0)), models_folder=str(tmp_path)
        )
    with pytest.raises(ValueError, match="'folds'"):
        run_cross_validation(train.filter("record_id > 0"), models_folder=str(tmp_path))
    with pytest.raises(ValueError, match=r"\['stopping_share'\]"):
        changed_config = replace(TWO_FOLD_VALIDATION, stopping_share=0.1)
        run_cross_validation(
            train, validation=changed_config, models_folder=str(tmp_path)
        )
    for mismatched_key, (column, sql_expr) in SINGLE_ROW_CHANGES.items():
        with pytest.raises(ValueError, match=rf"\['{mismatched_key}'\]"):
            run_cross_validation(
                train.withColumn(column, expr(sql_expr)), models_folder=str(tmp_path)
            )


def test_cross_validation_rejects_single_company(train):
    with pytest.raises(ValueError, match="two folds"):
        run_cross_validation(train.filter("record_id = 0"))
