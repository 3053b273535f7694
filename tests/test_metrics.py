"""Test metrics against brute-force references, covering ties, zero weights and single classes."""

import math
import random

import pytest
from riskfold.operators.fold_scores import decide_from_scores
from riskfold.operators.metrics import (
    approximate_roc_auc,
    log_loss,
    rank_by_auc,
    roc_auc,
    compute_roc_points,
)
from riskfold.plans.reports import build_cross_validation_report
from riskfold.queries.fold_metrics import approx_pooled_auc
from riskfold.schema import FOLD_SCORES_SCHEMA
from tests.expected import pairwise_auc, present
from tests.portfolio import NAN, create_df, write_tables

SCORED_SCHEMA = "run string, score double, label int, weight double"


@pytest.fixture(scope="module")
def runs():
    rng = random.Random(5)

    def generate_run(score_fn):
        labels = [rng.randint(0, 1) for _ in range(400)]
        return [
            (score_fn(rng.gauss(y, 1)), y, rng.choice([0, 0.1, 0.7, 30]))
            for y in labels
        ]

    return {
        "smooth": generate_run(lambda x: 1 / (1 + math.exp(-x))),
        "tied": generate_run(
            lambda x: rng.choice([None, NAN, 0.3, 0.5 + round(x) / 20])
        ),
        "crowded": [
            *generate_run(lambda x: 0.3 + x * 1e-13),
            (0.0, 0, 1.0),
            (1.0, 1, 1.0),
        ],
        None: [(0.2, 0, 1.0), (0.4, 1, 0.0)],
    }


@pytest.fixture(scope="module")
def scored(spark, runs):
    return create_df(
        spark,
        [(name, *row) for name, rows in runs.items() for row in rows],
        SCORED_SCHEMA,
    )


def drop_missing_scores(rows):
    return [row for row in rows if present(row[0]) is not None]


@pytest.mark.parametrize(
    ("metric", "error"), [(roc_auc, 1e-12), (approximate_roc_auc, 1e-3)]
)
def test_auc_matches_weighted_pairwise_auc(runs, scored, metric, error):
    actual = {row.run: row for row in metric(scored, ["run"]).collect()}
    for name, rows in runs.items():
        assert actual[name].records == len(drop_missing_scores(rows))
        assert actual[name].metric == pytest.approx(
            pairwise_auc(*zip(*drop_missing_scores(rows))), abs=error
        )


def test_approx_pooled_auc_deduplicates_scores(spark, runs, tmp_path):
    labels = [
        {"record_id": i, "default_12m": label, "weight": weight}
        for i, (_, label, weight) in enumerate(runs["tied"])
    ]
    scores = [
        {
            "record_id": i,
            "segment": "fin",
            "repeat_no": 1,
            "fold": i % 5 + 1,
            "score": row[0],
        }
        for i, row in enumerate([*runs["tied"], (0.9,)])
    ]
    data_dir = write_tables(
        tmp_path, past_labels=labels, oof_scores=scores + scores[:99]
    )
    rows = drop_missing_scores(runs["tied"])
    expected = ("fin", 1, len(rows), pytest.approx(pairwise_auc(*zip(*rows)), abs=1e-3))
    assert approx_pooled_auc(spark, data_dir).collect() == [expected]


def test_roc_curve_is_monotonic_and_ends_at_exactly_one(runs, scored):
    points = (
        compute_roc_points(scored, ["run"])
        .orderBy("threshold", ascending=False)
        .collect()
    )
    for name in ("smooth", "tied", "crowded"):
        rows, curve = drop_missing_scores(runs[name]), [
            point for point in points if point.run == name
        ]
        assert [point.threshold for point in reversed(curve)] == sorted(
            {row[0] for row in rows}
        )
        for rate_col, label in (("tpr", 1), ("fpr", 0)):
            cum_weights = [
                sum(w for s, y, w in rows if y == label and s >= p.threshold)
                for p in curve
            ]
            rates = [point[rate_col] for point in curve]
            assert rates == pytest.approx(
                [weight / cum_weights[-1] for weight in cum_weights]
            )
            assert rates == sorted(rates) and rates[-1] == 1
    assert [(p.tpr, p.fpr) for p in points if p.run is None] == [(None, 0), (None, 1)]


def test_log_loss_is_finite_when_true_class_has_zero_probability(spark):
    df = create_df(
        spark,
        [("a", 0.0, 1, 1.0), ("a", 0.5, 0, 3.0), ("b", 0.5, 0, 0.0)],
        SCORED_SCHEMA,
    )
    expected_loss = pytest.approx((15 * math.log(10) + 3 * math.log(2)) / 4)
    assert sorted(log_loss(df, ["run"]).collect()) == [
        ("a", 4.0, expected_loss),
        ("b", 0.0, None),
    ]


def test_tied_runs_share_rank_and_single_class_run_has_null_rank(spark):
    scores_by_run = {"a": (0.1, 0.9), "b": (0.4, 0.5), "c": (0.5, 0.5), "d": (0.5,)}
    rows = [
        (run, s, label, 1.0)
        for run, scores in scores_by_run.items()
        for label, s in enumerate(scores)
    ]
    ranked_df = rank_by_auc(create_df(spark, rows, SCORED_SCHEMA), ["run"]).select(
        "run", "auc_rank"
    )
    assert dict(ranked_df.collect()) == {"a": 1, "b": 1, "c": 3, "d": None}


def test_decisions_ignore_missing_and_duplicate_scores_and_use_strict_cutoff(spark):
    scores = [(1, 0.02), (1, 0.02), (2, 0.02), (3, 0.11), (4, NAN)]
    rows = [*[(1, "fin", 1, *score) for score in scores], (2, "no_fin", 1, 1, None)]
    decisions_df = decide_from_scores(create_df(spark, rows, FOLD_SCORES_SCHEMA))
    assert sorted(decisions_df.collect()) == [
        (1, "fin", 3, 0.05, 0),
        (2, "no_fin", 0, None, 0),
    ]


def test_report_computes_auc_for_averaged_repeats_and_masked_subset(spark, runs):
    rows = [
        (i, repeat, i % 2 + 1, score**repeat, label, weight, i < 100)
        for i, (score, label, weight) in enumerate(runs["smooth"])
        for repeat in (1, 2)
    ]
    key_schema = "record_id long, repeat_no int, fold int"
    value_schema = "score double, label int, weight double, in_mask boolean"
    report = build_cross_validation_report(
        create_df(spark, rows, f"{key_schema}, {value_schema}")
    )

    def expected_auc(rows):
        return pytest.approx(pairwise_auc(*zip(*rows)), abs=1e-5)

    assert (
        report["train_score"]
        == report["repeats"][1]["train_score"]
        == expected_auc(runs["smooth"])
    )
    assert report["fold_scores"] == {
        "1": expected_auc(runs["smooth"][::2]),
        "2": expected_auc(runs["smooth"][1::2]),
    }
    assert report["masked"]["train_score"] == expected_auc(runs["smooth"][:100])
