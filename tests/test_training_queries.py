"""Tests for model training queries, evaluated by AUC on held-out data."""

import json
import math
from statistics import fmean, pstdev

import pytest
from riskfold.queries.custom_run import configured_train_run
from riskfold.schema import ATTRIBUTES
from tests.expected import auc_of, present, records, segment_of

pytestmark = pytest.mark.slow
with_brief_boosting = pytest.mark.usefixtures("brief_boosting")

MIN_AUC = 0.72


def index_by_id(rows, segment=None, key="record_id"):
    return {
        row[key]: row for row in rows if segment is None or segment_of(row) == segment
    }


def get_profile_key(company):
    return tuple(present(company[name]) for name in ATTRIBUTES)


def assert_report_matches(run_dir, predictions):
    report = json.loads((run_dir / "report.json").read_text())
    fold_aucs = {
        str(fold): auc_of([row for row in predictions if row["fold"] == fold])
        for fold in range(1, 6)
    }
    assert report["fold_scores"] == pytest.approx(fold_aucs, abs=1e-5)
    summary = [report[name] for name in ("cv_score", "train_score_std", "train_score")]
    expected = [
        fmean(fold_aucs.values()),
        pstdev(fold_aucs.values()),
        auc_of(predictions),
    ]
    assert summary == pytest.approx(expected, abs=2e-5)


def test_run_with_custom_components_exceeds_min_auc(spark, portfolio):
    predictions = records(configured_train_run(spark, portfolio.folder))
    assert len(predictions) == len(portfolio.train) + len(portfolio.test)
    assert auc_of(predictions) > MIN_AUC
