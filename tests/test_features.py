"""Test edge cases for ratios, missing-value flags, rounding and feature selection."""

import math
from itertools import product
from statistics import NormalDist

import pytest

from riskfold.functions.decisions import predict
from riskfold.functions.normal import to_normal_quantiles
from riskfold.functions.numeric import double_array_sql, double_sql
from riskfold.functions.ratios import ratio
from riskfold.operators.features import (
    apply_missing_policy,
    replace_infinite,
    round_inputs,
    select_features,
    with_missing_flags,
)
from tests.expected import present
from tests.portfolio import INF, NAN, create_df


def collect_column(df):
    return [value for (value,) in df.collect()]


def test_division_by_zero_returns_infinity_with_numerator_sign(spark):
    pairs = list(product([-3.0, -0.0, 0.0, 2.0, NAN, None], repeat=2))

    def expected_ratio(numerator, denominator):
        if (
            present(numerator) is None
            or present(denominator) is None
            or numerator == denominator == 0
        ):
            return None
        return numerator / denominator if denominator else math.copysign(INF, numerator)

    result_df = create_df(spark, pairs, "top double, bottom double").select(
        ratio("top", "bottom")
    )
    assert collect_column(result_df) == [expected_ratio(*pair) for pair in pairs]


def test_double_literals_round_trip_exactly(spark):
    values = [0.1, -1e-320, 1e300, -2.5, 1e22, INF, -INF]
    from_scalars, from_array = spark.sql(
        f"SELECT array({', '.join(map(double_sql, values))}), {double_array_sql(values)}"
    ).first()
    assert from_scalars == from_array == values


def test_zero_minus_one_and_empty_string_are_not_missing(spark):
    df = create_df(
        spark, [(0.0, ""), (-1.0, None), (NAN, "x")], "ar_revenue double, staff string"
    )
    flags = with_missing_flags(df).select("has_na", "has_fin", "no_fin").collect()
    assert flags == [(0, True, False), (1, True, False), (1, False, True)]


def test_missing_policy_drops_or_keeps_incomplete_rows_and_treats_infinity_as_present(
    spark,
):
    df = create_df(
        spark, [(1, INF), (2, NAN), (3, None), (4, -1.0)], "id int, x double"
    )
    assert collect_column(apply_missing_policy(df, "drop").select("id")) == [1, 4]
    assert collect_column(apply_missing_policy(df, "keep").select("id")) == [2, 3]
    with pytest.raises(ValueError, match="group"):
        apply_missing_policy(df, "group")


def test_only_infinities_are_replaced(spark):
    df = create_df(spark, [(INF,), (-INF,), (None,), (1e308,)], "x double")
    assert collect_column(replace_infinite(df, 7.0)) == [7.0, 7.0, None, 1e308]


def test_rounds_half_to_even_and_preserves_infinities(spark):
    df = create_df(spark, [(0.25,), (0.75,), (-0.25,), (-INF,), (NAN,)], "x double")
    assert collect_column(round_inputs(df, ["x"], decimals=1)) == [
        0.2,
        0.8,
        -0.2,
        -INF,
        None,
    ]


def test_predicts_positive_only_above_cutoff(spark):
    df = create_df(spark, [(0.05,), (0.050001,), (NAN,), (None,)], "score double")
    assert collect_column(df.select(predict(0.05))) == [0, 1, 0, 0]


def test_select_features_applies_renames_and_lists_available_columns_on_error(spark):
    df = create_df(spark, [(1, True, NAN)], "id int, flag boolean, old double")
    selected_df = select_features(df, ["a.b", "flag"], {"old": "a.b"}, keep=["id"])
    assert selected_df.collect() == [(1, None, 1.0)]
    with pytest.raises(KeyError, match=r"\['old'\].*\['id', 'flag', 'new'\]"):
        select_features(df, ["old"], {"old": "new"})


def test_normal_quantiles_match_standard_library(spark):
    probabilities = [
        1e-7,
        1e-4,
        0.02424,
        0.02426,
        *[i / 100 for i in range(3, 100)],
        1 - 1e-7,
    ]
    df = create_df(spark, [(p,) for p in [*probabilities, None]], "level double")
    expected = [*map(NormalDist().inv_cdf, probabilities), None]
    assert collect_column(to_normal_quantiles(df, ["level"])) == pytest.approx(
        expected, abs=1e-8
    )
