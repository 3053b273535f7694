"""End-to-end CLI tests with small models: training outputs and scoring with a saved run."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from riskfold.cli import main
from riskfold.queries.populations import read_train, read_test
from riskfold.sources.delimited import read_submission, write_delimited
from tests.expected import assert_same_rows, auc_of, records

SMALL_BOOSTING_CONFIG = {
    "model.max_rounds": 10,
    "model.learning_rate": 0.2,
    "model.min_leaf_rows": 30,
}


@pytest.fixture(scope="module")
def settings(spark, portfolio, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("files")
    write_delimited(read_train(spark, portfolio.folder), str(base_dir / "train"))
    write_delimited(read_test(spark, portfolio.folder), str(base_dir / "test"))
    return {
        "work_dir": str(base_dir / "runs"),
        "dataset.train_path": str(base_dir / "train"),
        "dataset.test_path": str(base_dir / "test"),
        "validation.splitter.folds": 2,
        "validation.repeats": 1,
    }


@pytest.fixture(scope="module")
def final_submission(settings):
    path = f"{settings['work_dir']}/final"
    options = [
        f"--set={name}={value}"
        for name, value in (settings | SMALL_BOOSTING_CONFIG).items()
    ]
    main(["train-both", path, *options])
    return path


@pytest.fixture(scope="module")
def fin_run(final_submission):
    (run_dir,) = Path(final_submission).parent.glob("boost_fin-*")
    return run_dir


def test_combined_submission_covers_every_test_company(
    spark, portfolio, final_submission
):
    submission = sorted(read_submission(spark, final_submission).collect())
    assert [row.id for row in submission] == [
        row["record_id"] for row in portfolio.test
    ]
    assert {row.predict for row in submission} == {0, 1}


def test_report_and_submission_match_predictions(spark, fin_run):
    predictions_df = spark.read.parquet(str(fin_run / "predictions"))
    train_df, test_df = (predictions_df.filter(f"test_flg = {flag}") for flag in (0, 1))
    report = json.loads((fin_run / "report.json").read_text())
    holdout_count = sum(report["holdout"][cell] for cell in ("tp", "fp", "tn", "fn"))
    auc = auc_of(records(train_df))

    assert (report["run_name"], report["seed"]) == ("boost_fin", 45657)
    assert holdout_count == math.ceil(train_df.count() / 5)
    assert (
        report["cross_validation"]["train_score"] == pytest.approx(auc, abs=1e-5)
        and auc > 0.75
    )
    expected_df = test_df.selectExpr("record_id AS id", "int(score > 0.05) AS predict")
    assert_same_rows(
        read_submission(spark, str(fin_run / "submission")), records(expected_df)
    )


def test_saved_run_reproduces_training_time_predictions(
    spark, settings, fin_run, tmp_path
):
    main(
        ["score", str(fin_run), settings["dataset.test_path"], str(tmp_path / "scores")]
    )
    predictions_df = spark.read.parquet(str(fin_run / "predictions")).filter(
        "test_flg = 1"
    )
    expected = records(predictions_df.select("record_id", "score", "predict"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "scores")), expected)
