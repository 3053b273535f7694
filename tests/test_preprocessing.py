"""Test preprocessing steps against NumPy references and through a save/load round trip."""

from bisect import bisect_left, bisect_right
from statistics import NormalDist

import numpy as np
import pytest

from riskfold.operators.preprocessing import (
    MedianImputer,
    OneHotEncoder,
    FittedPreprocessor,
    Preprocessor,
    FittedQuantileNormalizer,
    QuantileNormalizer,
    RobustScaler,
    fit_steps,
)
from riskfold.queries import preprocessing as queries
from tests.expected import assert_same_rows, present, records, segment_of, with_ratios
from tests.portfolio import INF, NAN, create_df


@pytest.fixture(scope="module")
def companies(portfolio):
    """Return the companies that have financial statements, with training rows first."""
    return [
        {"test_flg": flag, **row}
        for flag, table in enumerate([portfolio.train, portfolio.test])
        for row in table
        if segment_of(row) == "fin"
    ]


@pytest.fixture(scope="module")
def train(companies):
    return np.array([row["test_flg"] == 0 for row in companies])


def impute_median(companies, column, train_mask):
    values = np.array([row[column] for row in companies], dtype=float)
    return np.where(np.isnan(values), np.nanmedian(values[train_mask]), values)


def robust_scale(values, train_mask):
    q1, median, q3 = np.quantile(values[train_mask], [0.25, 0.5, 0.75])
    return (values - median) / (q3 - q1 or 1)


def quantile_normalize(values, train_mask):
    sorted_values = np.sort(values[train_mask])
    levels = np.arange(100) / 99
    grid = np.interp(
        np.arange(100) * (len(sorted_values) - 1) / 99,
        np.arange(len(sorted_values)),
        sorted_values,
    )
    cdf = (
        np.interp(values, grid, levels) - np.interp(-values, -grid[::-1], -levels[::-1])
    ) / 2
    cdf = np.where(values <= grid[0], 0, np.where(values >= grid[-1], 1, cdf))
    return np.array([NormalDist().inv_cdf(p) for p in np.clip(cdf, 1e-7, 1 - 1e-7)])


def build_expected_rows(companies, **columns):
    return [
        {
            "test_flg": row["test_flg"],
            "record_id": row["record_id"],
            **dict(zip(columns, values)),
        }
        for row, *values in zip(companies, *columns.values())
    ]


def test_skewed_amounts_are_normalized_with_training_quantiles(
    spark, portfolio, companies, train
):
    expected = {
        name: quantile_normalize(impute_median(companies, name, train), train)
        for name in queries.SKEWED_AMOUNTS
    }
    actual_df = queries.quantile_normalize(spark, portfolio.folder)
    assert_same_rows(
        actual_df, build_expected_rows(companies, **expected), tolerance=1e-7
    )


def test_each_column_is_transformed_according_to_its_role(
    spark, portfolio, companies, train
):
    train_categories = {
        row["ul_staff_range"] for row in companies if row["test_flg"] == 0
    }
    categories = [*sorted(train_categories - {None}, key=str.encode), None]
    preprocessor = queries.COLUMN_PREPROCESSOR
    imputed = {
        name: impute_median(companies, name, train)
        for name in (*preprocessor.continuous, *preprocessor.skewed)
    }
    expected = build_expected_rows(
        companies,
        staff_one_hot=[
            [float(row["ul_staff_range"] == category) for category in categories]
            for row in companies
        ],
        **{
            name: robust_scale(imputed[name], train) for name in preprocessor.continuous
        },
        **{
            name: robust_scale(quantile_normalize(imputed[name], train), train)
            for name in preprocessor.skewed
        },
        ul_founders_cnt=[present(row["ul_founders_cnt"]) for row in companies],
        has_fin=[1.0] * len(companies),
    )
    assert_same_rows(
        queries.column_group_transform(spark, portfolio.folder), expected, 1e-7
    )


def test_approx_quantile_levels_are_monotonic_and_within_rank_error(
    spark, portfolio, companies
):
    actual = records(queries.approx_quantile_levels(spark, portfolio.folder))
    actual.sort(key=lambda row: (row["test_flg"], row["record_id"]))
    for name in queries.SKEWED_AMOUNTS:
        pairs = [
            (present(row[name]), levels[name])
            for row, levels in zip(companies, actual, strict=True)
        ]
        assert all((value is None) == (level is None) for value, level in pairs)
        train_values = sorted(
            row[name]
            for row in companies
            if not row["test_flg"] and present(row[name]) is not None
        )
        pairs = sorted(pair for pair in set(pairs) if pair[0] is not None)
        assert len(dict(pairs)) == len(pairs)
        assert [level for _, level in pairs] == sorted(level for _, level in pairs)
        for value, level in pairs:
            assert bisect_left(train_values, value) / len(train_values) - 0.02 <= level
            assert level <= bisect_right(train_values, value) / len(train_values) + 0.02


def test_approx_quartiles_treat_infinite_ratios_as_zero(spark, portfolio, companies):
    estimates = queries.approx_scaler_parameters(spark, portfolio.folder).collect()
    actual = {row.feature: row for row in estimates}
    train_rows = [with_ratios(row) for row in companies if not row["test_flg"]]
    assert len(actual) == 66
    for name in ("r_1_a", "ogrn_age"):
        values = np.array([row[name] for row in train_rows], dtype=float)
        sorted_values = np.sort(
            np.where(np.isinf(values), 0, values)[~np.isnan(values)]
        )
        assert actual[name].present == len(sorted_values)
        for level, estimate in zip((0.25, 0.5, 0.75), actual[name][2:]):
            assert (
                bisect_left(sorted_values, estimate)
                <= (level + 0.001) * len(sorted_values) + 1
            )
            assert (
                bisect_right(sorted_values, estimate)
                >= (level - 0.001) * len(sorted_values) - 1
            )


def test_signed_zeros_map_to_same_quantile_level(spark):
    grids = {"inner": [-1.0, -0.0, -0.0, 0.0, 2.0], "lowest": [0.0, 0.0, 1.0]}
    df = create_df(spark, [(-0.0, -0.0), (0.0, 0.0)], "inner double, lowest double")
    assert (
        FittedQuantileNormalizer(grids, normal=False).transform(df).collect()
        == [(0.5, 0.0)] * 2
    )


def test_reloaded_preprocessor_handles_constant_missing_and_unseen_values(
    spark, tmp_path
):
    schema = "kind string, flat double, empty double, same double, blank double"
    train_df = create_df(
        spark, [("> 500", 2.0, None, 5.0, NAN), (">500", NAN, NAN, 5.0, None)], schema
    )
    preprocessor = Preprocessor(
        categorical=["kind"],
        continuous=["flat", "empty"],
        skewed=["same", "blank"],
        replace_infinite=9.0,
        imputer=MedianImputer(add_indicator=True),
    )
    preprocessor.fit(train_df).save(spark, str(tmp_path / "steps.json"))
    fitted = FittedPreprocessor.load(spark, str(tmp_path / "steps.json"))
    (row,) = records(
        fitted.transform(create_df(spark, [("new", INF, 1.0, 5.0, 1.0)], schema))
    )
    assert {name: row[name] for name in fitted.features} == {
        "kind_500": 0.0,
        "kind_500_1": 0.0,
        "flat": 7.0,
        "empty": None,
        "flat_missing_flag": 0.0,
        "empty_missing_flag": 0.0,
        "same": 0.0,
        "blank": None,
        "blank_missing_flag": 0.0,
    }


def test_fit_rejects_conflicting_roles_too_many_categories_and_infinities(spark):
    df = create_df(spark, [(1.0,), (2.0,), (INF,)], "x double")
    with pytest.raises(ValueError, match="only one role"):
        Preprocessor(continuous=["x"], other=["x"]).fit(df)
    with pytest.raises(ValueError, match="over 2 categories"):
        OneHotEncoder(max_categories=2).fit(df, ["x"])
    with pytest.raises(ValueError, match="infinite"):
        QuantileNormalizer().fit(df, ["x"])


def test_fit_steps_matches_fitting_each_step_sequentially(spark):
    skewed = [None if i % 5 < 2 else float(i**3 % 977 - 300) for i in range(203)]
    columns = {
        "skewed": skewed,
        "full": [*map(float, range(203))],
        "empty": [None] * 203,
    }
    train_df = create_df(
        spark, zip(*columns.values()), "skewed double, full double, empty double"
    )
    steps = [MedianImputer(), QuantileNormalizer(points=20), RobustScaler()]
    for step, fitted in zip(steps, fit_steps(train_df, list(columns), steps).steps):
        assert fitted == step.fit(train_df, list(columns))
        train_df = fitted.transform(train_df)
