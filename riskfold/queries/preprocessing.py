"""Imputation, scaling, normalisation and encoding, fitted on train and applied to all records."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskfold.functions.numeric import numeric_array
from riskfold.functions.ratios import DERIVED_FEATURES
from riskfold.operators.features import (
    is_train,
    replace_infinite,
    select_features,
    with_derived_features,
    with_missing_flags,
)
from riskfold.operators.preprocessing import (
    MedianImputer,
    OneHotEncoder,
    FittedPreprocessor,
    Preprocessor,
    QuantileNormalizer,
    RobustScaler,
    PreprocessingStep,
    count_missing_by_column,
    fit_steps,
    list_categories,
)
from riskfold.operators.quantiles import QUARTILES, approximate_quantiles
from riskfold.queries.populations import read_train_test, read_train
from riskfold.queries.sql_parts import COMPANIES_SQL, expand_template
from riskfold.schema import (
    AGES,
    BALANCE_SHEET,
    DOUBLE,
    FIN,
    INT,
    LONG,
    NUMERIC_ATTRIBUTES,
    RECORD_KEY,
    STAFF_RANGE,
    STRING,
    double_fields,
    make_schema,
)
from riskfold.session import run_concurrently
from riskfold.sources.storage import new_temp_path
from riskfold.sources.tables import create_small_df

SKEWED_AMOUNTS = (
    "ar_revenue",
    "ab_own_capital",
    "ab_cash_and_securities",
    "ul_capital_sum",
)

COLUMN_PREPROCESSOR = Preprocessor(
    categorical=(STAFF_RANGE,),
    continuous=("ogrn_age", "adr_actual_age"),
    skewed=("ar_revenue", "ul_capital_sum"),
    other=("ul_founders_cnt", "has_fin"),
)

_SCALER_SCHEMA = make_schema(
    feature=STRING, missing=LONG, **double_fields(["median", "q25", "q75", "scale"])
)
_QUANTILE_ESTIMATE_SCHEMA = make_schema(
    feature=STRING, present=LONG, **double_fields(["q25", "median", "q75"])
)
_QUANTILE_GRID_SCHEMA = make_schema(feature=STRING, point=INT, quantile=DOUBLE)


def fit_scaler_parameters(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the imputer and robust scaler; return their parameters per numeric attribute."""
    train_df = read_train(spark, sf_dir, FIN)
    fitted, missing_counts = run_concurrently(
        spark,
        lambda: fit_steps(
            train_df, NUMERIC_ATTRIBUTES, [MedianImputer(), RobustScaler()]
        ),
        lambda: count_missing_by_column(train_df, NUMERIC_ATTRIBUTES),
    )
    imputer, scaler = _save_and_reload(spark, fitted, output).steps
    parameters = [
        (name, missing_counts[name], imputer.fills[name], q25, q75, scaler.scale(name))
        for name, (q25, _, q75) in scaler.quartiles.items()
    ]
    return create_small_df(spark, parameters, _SCALER_SCHEMA)


def robust_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Centre the balance sheet columns on the training median and scale by the training IQR."""
    return _fit_transform(
        spark, sf_dir, BALANCE_SHEET, [MedianImputer(), RobustScaler()]
    )


def impute_with_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the five age columns with the training median and add missing-value indicators."""
    imputer = replace(
        MedianImputer().fit(read_train(spark, sf_dir), AGES), flagged=AGES
    )
    return imputer.transform(read_train_test(spark, sf_dir).select(*RECORD_KEY, *AGES))


def quantile_grid(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the quantile normaliser; return its 100 quantiles for each skewed amount."""
    steps = [MedianImputer(), QuantileNormalizer()]
    fitted = fit_steps(read_train(spark, sf_dir, FIN), SKEWED_AMOUNTS, steps)
    grids = _save_and_reload(spark, fitted, output).steps[-1].grids
    points = [
        (name, *point) for name, grid in grids.items() for point in enumerate(grid)
    ]
    return create_small_df(spark, points, _QUANTILE_GRID_SCHEMA)


def quantile_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map the skewed amounts to a normal distribution using their training quantiles."""
    return _fit_transform(
        spark, sf_dir, SKEWED_AMOUNTS, [MedianImputer(), QuantileNormalizer()]
    )


def approx_quantile_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map the skewed amounts to [0, 1] using a single-pass quantile sketch of the training set."""
    approx_normalizer = QuantileNormalizer(points=201, normal=False, rank_error=0.005)
    return _fit_transform(spark, sf_dir, SKEWED_AMOUNTS, [approx_normalizer])


def approx_scaler_parameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the quartiles of all numeric attributes and derived features in a single pass."""
    train_df = replace_infinite(
        with_derived_features(read_train(spark, sf_dir, FIN)), 0.0
    )
    columns = [*NUMERIC_ATTRIBUTES, *DERIVED_FEATURES]
    estimates = approximate_quantiles(train_df, columns, QUARTILES, rank_error=0.001)
    rows = [
        (name, estimate.present, *estimate.quantiles)
        for name, estimate in estimates.items()
    ]
    return create_small_df(spark, rows, _QUANTILE_ESTIMATE_SCHEMA)


def category_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the staff ranges seen in training, with their one-hot positions and column names."""
    return list_categories(read_train(spark, sf_dir), STAFF_RANGE)


def one_hot_staff_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode each record's staff range using the categories seen in training."""
    encoder = OneHotEncoder().fit(read_train(spark, sf_dir), [STAFF_RANGE])
    return read_train_test(spark, sf_dir).select(
        *RECORD_KEY, encoder.vector(STAFF_RANGE).alias("one_hot")
    )


def column_group_transform(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Preprocess the ``fin`` segment, transforming each column according to its column group."""
    df = with_missing_flags(read_train_test(spark, sf_dir, FIN))
    preprocessor = COLUMN_PREPROCESSOR
    fitted = _save_and_reload(spark, preprocessor.fit(df.filter(is_train())), output)
    numeric_columns = [
        *preprocessor.continuous,
        *preprocessor.skewed,
        *preprocessor.other,
    ]
    one_hot = numeric_array(
        name for name in fitted.features if name not in numeric_columns
    ).cast("array<double>")
    transformed_df = fitted.transform(df).withColumn("staff_one_hot", one_hot)
    return select_features(
        transformed_df, numeric_columns, keep=[*RECORD_KEY, "staff_one_hot"]
    )


def _fit_transform(
    spark: SparkSession,
    sf_dir: str,
    columns: Sequence[str],
    steps: Sequence[PreprocessingStep],
) -> DataFrame:
    """Fit ``steps`` on the ``fin`` training records and transform ``columns`` in both splits."""
    fitted = fit_steps(read_train(spark, sf_dir, FIN), columns, steps)
    return fitted.transform(
        read_train_test(spark, sf_dir, FIN).selectExpr(*RECORD_KEY, *columns)
    )


def _save_and_reload(
    spark: SparkSession, fitted: FittedPreprocessor, output: str | None
) -> FittedPreprocessor:
    """Save the fitted preprocessor and reload it, so the result matches what later runs load."""
    path = posixpath.join(
        output or new_temp_path(spark, "preprocessing"), "preprocessing.json"
    )
    fitted.save(spark, path)
    return FittedPreprocessor.load(spark, path)


_FIN_COMPANIES_SQL = f"(FROM {COMPANIES_SQL} WHERE segment = 'fin')"


def _impute_median_sql(
    columns: Sequence[str], relation: str = _FIN_COMPANIES_SQL
) -> str:
    """Build SQL that unpivots ``columns`` to ``feature`` and ``x``, imputing training medians."""
    return f"""(
        SELECT test_flg, record_id, feature, raw IS NULL AS gap,
            median(raw) FILTER (test_flg = 0) OVER (PARTITION BY feature) AS fill,
            coalesce(raw, fill) AS x
        FROM {relation} UNPIVOT INCLUDE NULLS (raw FOR feature IN ({expand_template("@", columns)}))
    )"""


def _scaled(relation: str) -> str:
    return f"""(
        WITH given AS MATERIALIZED (FROM {relation}), fitted AS (
            SELECT feature, quantile_cont(x, [0.25, 0.5, 0.75]) AS q
            FROM given WHERE test_flg = 0 GROUP BY feature
        )
        SELECT test_flg, record_id, feature, (x - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]) AS x
        FROM given LEFT JOIN fitted USING (feature)
    )"""


_PIVOT_TEMPLATE = "max(x) FILTER (feature = '@') AS @"

FIT_SCALER_PARAMETERS_SQL = f"""
SELECT feature, count(*) FILTER (gap) AS missing, max(fill) AS median,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75,
    if(q75 = q25, 1, q75 - q25) AS scale
FROM {_impute_median_sql(NUMERIC_ATTRIBUTES)} WHERE test_flg = 0 GROUP BY feature
"""

ROBUST_SCALE_SQL = f"""
SELECT test_flg, record_id, {expand_template(_PIVOT_TEMPLATE, BALANCE_SHEET)}
FROM {_scaled(_impute_median_sql(BALANCE_SHEET))} GROUP BY test_flg, record_id
"""

IMPUTE_WITH_INDICATORS_SQL = f"""
SELECT test_flg, record_id, {expand_template(_PIVOT_TEMPLATE, AGES)},
    {expand_template("max(gap::DOUBLE) FILTER (feature = '@') AS @_missing_flag", AGES)}
FROM {_impute_median_sql(AGES, COMPANIES_SQL)} GROUP BY test_flg, record_id
"""

QUANTILE_GRID_SQL = f"""
WITH sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs, count(*) - 1 AS last
    FROM {_impute_median_sql(SKEWED_AMOUNTS)} WHERE test_flg = 0 GROUP BY feature
), neighbours AS (
    SELECT feature, point, xs[point * last // 99 + 1] AS low,
        xs[(point * last + 98) // 99 + 1] AS high, point * last % 99 / 99 AS part
    FROM (SELECT *, unnest(range(100)) AS point FROM sorted)
)
SELECT feature, point::INT AS point, low + part * (high - low) AS quantile FROM neighbours
"""

CATEGORY_LEVELS_SQL = r"""
SELECT (row_number() OVER (ORDER BY ul_staff_range NULLS LAST) - 1)::INT AS position,
    ul_staff_range AS category,
    'ul_staff_range_' || coalesce(regexp_replace(category, '[(\[\]>< ]', '', 'g'), 'nan')
        AS column_name,
    count(*) AS records
FROM train_companies GROUP BY ul_staff_range
"""

ONE_HOT_STAFF_RANGE_SQL = f"""
SELECT test_flg, record_id,
    [(category IS NOT DISTINCT FROM ul_staff_range)::DOUBLE FOR category IN categories] AS one_hot
FROM (
    SELECT *, (SELECT list(category ORDER BY position) FROM ({CATEGORY_LEVELS_SQL})) AS categories
    FROM {COMPANIES_SQL}
)
"""
