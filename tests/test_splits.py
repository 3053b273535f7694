"""Tests for holdout and fold splits: sizes, randomness and independence from partitioning."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskfold.operators.splits import (
    GroupFolds,
    StratifiedFolds,
    assign_equal_size_groups,
    allocate_holdout_quotas,
    with_holdout,
    with_stable_holdout,
)
from riskfold.queries import splits as queries
from riskfold.queries.populations import read_train
from tests.expected import assign_folds_greedily
from tests.portfolio import create_df


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 6) | st.integers(1, 300), max_size=80), st.integers(2, 7)
)
def test_cyclic_fold_assignment_matches_greedy_assignment(sizes, num_folds):
    sizes = sorted(sizes, reverse=True)
    fold_sizes = [0] * num_folds
    assignments = []
    for size, same_size_groups in groupby(sizes):
        for length, cycle in assign_equal_size_groups(
            fold_sizes, size, len(list(same_size_groups))
        ):
            assignments += [cycle[i % len(cycle)] for i in range(length)]
    assert assignments == assign_folds_greedily(sizes, num_folds)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=5))
def test_quotas_sum_to_holdout_size_and_are_proportional(sizes):
    quotas = allocate_holdout_quotas(sizes, 0.2)
    total = sum(sizes)
    assert sum(quotas) == -(-total // 5)
    assert all(
        quota - sum(quotas) * size // total in (0, 1)
        for quota, size in zip(quotas, sizes)
    )


def test_group_folds_handle_skewed_and_null_group_keys(spark, large_table_paths):
    sizes = {
        "shell": 40,
        None: 7,
        "a": 5,
        "b": 5,
        **dict.fromkeys("cdefghijklmnopqrs", 1),
    }
    group_keys = [name for name, size in sizes.items() for _ in range(size)]
    df = create_df(spark, enumerate(group_keys), "record_id long, company string")
    expected = dict(zip(sizes, assign_folds_greedily(sizes.values(), 3)))
    actual = GroupFolds(3, group="company").assign(df).collect()
    assert sorted(row.record_id for row in actual) == list(range(len(group_keys)))
    assert all(row.fold == expected[row.company] + 1 for row in actual)
    assert all(row.group_size == sizes[row.company] for row in actual)


@pytest.mark.parametrize(
    "query", [queries.stratified_folds, queries.stratified_folds_by_outcome]
)
def test_stratified_folds_are_balanced_overall_and_per_stratum(spark, portfolio, query):
    actual = sorted(query(spark, portfolio.folder).collect())
    assert [row.record_id for row in actual] == [
        row["record_id"] for row in portfolio.train
    ]
    counts = defaultdict(Counter)
    for _, stratum, fold in actual:
        counts[stratum][fold] += 1
        counts["all"][fold] += 1
    for fold_counts in counts.values():
        assert np.ptp([fold_counts[fold] for fold in range(1, 6)]) <= 1
    adjacent_same_fold_rate = np.mean(np.diff([row.fold for row in actual]) == 0)
    assert adjacent_same_fold_rate == pytest.approx(0.2, abs=0.05)


def test_stratified_holdout_has_exact_size_and_preserves_default_rate(spark, portfolio):
    actual = queries.stratified_holdout(spark, portfolio.folder).collect()
    holdout_rows = [row for row in actual if row.is_holdout]
    assert len(holdout_rows) == math.ceil(len(portfolio.train) / 5)
    expected_defaults = len(holdout_rows) * np.mean([row.default_12m for row in actual])
    assert abs(sum(row.default_12m for row in holdout_rows) - expected_defaults) <= 0.5


def test_splits_depend_on_seed_but_not_partitioning(spark, portfolio):
    df = read_train(spark, portfolio.folder).select("record_id", "default_12m")

    def split(df, seed):
        return set(
            with_holdout(StratifiedFolds(seed=seed).assign(df), 0.2, seed).collect()
        )

    assert split(df.repartition(7), 1) == split(df, 1) != split(df, 2)


def test_stable_holdout_preserves_assignments_when_rows_are_removed(spark, portfolio):
    full_df = queries.approx_stratified_holdout(spark, portfolio.folder)
    for label in (0, 1):
        holdout_flags = [
            row.is_holdout for row in full_df.filter(f"default_12m = {label}").collect()
        ]
        assert abs(sum(holdout_flags) - len(holdout_flags) / 5) <= 1.6 * math.sqrt(
            len(holdout_flags)
        )
    subset_df = full_df.drop("is_holdout").filter("record_id > 900").repartition(3)
    assert set(with_stable_holdout(subset_df, 0.2, 45657).collect()) < set(
        full_df.collect()
    )


def test_empty_input_produces_empty_splits(spark):
    df = create_df(spark, [], "record_id long, default_12m int, group_key string")
    assert with_holdout(df, 0.2, 1).count() == GroupFolds().assign(df).count() == 0
