"""Test exact (histogram-based) and approximate (sketch-based) quantiles against sorted data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from riskfold.operators import quantiles
from riskfold.operators.quantiles import (
    approximate_quantiles,
    compute_bin_edges,
    compute_quantiles,
    evenly_spaced_levels,
    compute_order_statistics,
)
from tests.portfolio import INF, NAN, create_df

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(3)
    return {
        "heavy": rng.standard_cauchy(NUM_ROWS) * 1e9,
        "tied": rng.choice([0.0, -0.0, 0.0, 1.0, 5.0, NAN], NUM_ROWS),
        "crowded": np.r_[1 + rng.integers(0, 500, NUM_ROWS - 1) * 2.0**-52, 1.001],
        "tiny": 10 ** rng.uniform(-12, -3, NUM_ROWS),
        "single": np.r_[4.0, np.full(NUM_ROWS - 1, NAN)],
    }


@pytest.fixture(scope="module")
def rows(spark, columns):
    schema = ", ".join(f"{name} double" for name in [*columns, "empty"])
    return create_df(spark, zip(*columns.values()), schema)


def test_exact_quantiles_match_numpy(rows, columns):
    levels = evenly_spaced_levels(13)
    actual = compute_quantiles(rows, rows.columns, levels)
    assert actual.pop("empty") == [None] * 13
    for name, values in columns.items():
        expected = np.nanquantile(values, [float(level) for level in levels])
        tolerance = 1e-15 if name == "crowded" else 1e-9
        assert actual[name] == pytest.approx(expected, rel=tolerance, abs=0)


def test_order_statistics_handle_infinities(spark):
    values = [-INF, -1.7e308, 0.0, 1.7e308, INF, INF]
    actual = compute_order_statistics(
        create_df(spark, zip(values), "x double"), {"x": range}
    )["x"]
    assert actual.at_rank == dict(enumerate(values))


def test_bin_edges_assign_values_by_minimum_rank(rows, columns):
    for name, edges in compute_bin_edges(rows, ["heavy", "tied", "single"], 7).items():
        sorted_values = np.sort(columns[name][~np.isnan(columns[name])])
        min_ranks = np.searchsorted(sorted_values, sorted_values)
        assert (
            np.searchsorted(edges, sorted_values) == 7 * min_ranks // len(sorted_values)
        ).all()


@pytest.fixture
def cells_by_scan(monkeypatch):
    original_histogram = quantiles._histogram
    cell_counts = []

    def spy_histogram(*args):
        cell_counts.append(original_histogram(*args).count())
        return original_histogram(*args)

    monkeypatch.setattr(quantiles, "_histogram", spy_histogram)
    return cell_counts


def test_small_column_resolves_all_ranks_in_two_scans(spark, cells_by_scan):
    values = [10.0**power for power in range(-60, -2)]
    actual = compute_order_statistics(
        create_df(spark, zip(values), "x double"), {"x": range}
    )["x"]
    assert actual.at_rank == dict(enumerate(values)) and len(cells_by_scan) == 2


def test_large_column_resolves_many_ranks_with_few_histogram_cells(
    spark, cells_by_scan
):
    count, step = 1_000_000, 3_907
    df = spark.range(count).selectExpr("id / 8 AS x")
    actual = compute_order_statistics(df, {"x": lambda size: range(0, size, step)})["x"]
    assert actual.at_rank == {rank: rank / 8 for rank in range(0, count, step)}
    assert len(cells_by_scan) == 3 and sum(cells_by_scan) < count / 3


def test_approximate_quantiles_are_within_rank_error(rows, columns):
    levels = evenly_spaced_levels(5)
    actual = approximate_quantiles(rows, rows.columns, levels, rank_error=0.01)
    assert actual.pop("empty") == (0, [None] * 5)
    for name, (count, estimates) in actual.items():
        sorted_values = np.sort(columns[name][~np.isnan(columns[name])])
        assert count == len(sorted_values)
        for level, estimate in zip(levels, estimates):
            assert bisect_left(sorted_values, estimate) <= (level + 0.01) * count
            assert bisect_right(sorted_values, estimate) >= (level - 0.01) * count
