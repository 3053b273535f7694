"""Queries for missing-value flags, derived features, row filtering and feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.functions.ratios import DERIVED_FEATURES
from riskfold.operators.features import (
    count_infinite,
    count_missing,
    apply_missing_policy,
    nan_as_null,
    replace_infinite,
    select_features,
    union_train_test,
    with_derived_features,
    with_missing_flags,
)
from riskfold.queries.populations import read_train_test, read_train, read_test
from riskfold.queries.sql_parts import ATTRIBUTES_SQL, COMPANIES_SQL, expand_template
from riskfold.schema import ATTRIBUTES, LABEL, NO_FIN, RECORD_KEY, TARGET

REGISTER_RENAMES = {
    "ul_capital_sum": "capital",
    "ul_founders_cnt": "founders",
    "ogrn_age": "registration_age",
    "adr_actual_age": "address_age",
}


def missing_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each record has missing values and whether it has financial statements."""
    # Flag each split before the union so the test set's absent label is not counted as missing.
    splits = map(
        with_missing_flags, (read_train(spark, sf_dir), read_test(spark, sf_dir))
    )
    return union_train_test(*splits).select(*RECORD_KEY, "has_na", "has_fin", "no_fin")


def derived_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each record's turnover, profit, liquidity and debt ratios and register features."""
    return with_derived_features(read_train_test(spark, sf_dir)).selectExpr(
        *RECORD_KEY, *DERIVED_FEATURES
    )


def replace_infinite_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace infinite derived feature values with 0, counting them per record in ``replaced``."""
    features_df = derived_features(spark, sf_dir)
    return replace_infinite(
        features_df.withColumn("replaced", count_infinite(DERIVED_FEATURES)), 0.0
    )


def select_renamed_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the ``no_fin`` segment's features under readable names, along with ``target``."""
    feature_names = list(REGISTER_RENAMES.values())
    df = read_train_test(spark, sf_dir, NO_FIN).withColumnRenamed(LABEL, TARGET)
    selected_df = select_features(
        df, feature_names, REGISTER_RENAMES, keep=[*RECORD_KEY, TARGET]
    )
    return selected_df.select(*RECORD_KEY, *feature_names, TARGET)


def drop_incomplete_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop training records with a missing attribute or derived feature; keep all test records."""
    df = _filter_train(spark, sf_dir, "drop")
    return nan_as_null(df.selectExpr(*RECORD_KEY, *ATTRIBUTES, LABEL))


def keep_incomplete_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return missing-value counts for incomplete training records and all test records."""
    df = _filter_train(spark, sf_dir, "keep")
    missing_count = count_missing(df, [*ATTRIBUTES, *DERIVED_FEATURES])
    return df.select(*RECORD_KEY, missing_count.alias("missing_values"), LABEL)


def _filter_train(spark: SparkSession, sf_dir: str, policy: str) -> DataFrame:
    train_df = apply_missing_policy(
        with_derived_features(read_train(spark, sf_dir)), policy
    )
    return union_train_test(train_df, with_derived_features(read_test(spark, sf_dir)))


_MISSING_COUNT_SQL = expand_template(
    "(@ IS NULL)::INT", [*ATTRIBUTES, *DERIVED_FEATURES], " + "
)

MISSING_FLAGS_SQL = f"""
SELECT test_flg, record_id, ({expand_template("@ IS NULL", ATTRIBUTES, " OR ")})::INT AS has_na,
    segment = 'fin' AS has_fin, segment = 'no_fin' AS no_fin
FROM {COMPANIES_SQL}
"""

DERIVED_FEATURES_SQL = f"SELECT test_flg, record_id, {expand_template('@', DERIVED_FEATURES)} FROM {COMPANIES_SQL}"

REPLACE_INFINITE_VALUES_SQL = f"""
SELECT test_flg, record_id, {expand_template("if(isinf(@), 0, @) AS @", DERIVED_FEATURES)},
    {expand_template("coalesce(isinf(found.@), false)::INT", DERIVED_FEATURES, " + ")} AS replaced
FROM {COMPANIES_SQL} AS found
"""

SELECT_RENAMED_FEATURES_SQL = f"""
SELECT test_flg, record_id, ul_capital_sum AS capital, ul_founders_cnt AS founders,
    ogrn_age AS registration_age, adr_actual_age AS address_age, default_12m AS target
FROM {COMPANIES_SQL} WHERE segment = 'no_fin'
"""

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT test_flg, record_id, {ATTRIBUTES_SQL}, default_12m
FROM {COMPANIES_SQL} WHERE test_flg = 1 OR {_MISSING_COUNT_SQL} = 0
"""

KEEP_INCOMPLETE_ROWS_SQL = f"""
SELECT test_flg, record_id, {_MISSING_COUNT_SQL} AS missing_values, default_12m
FROM {COMPANIES_SQL} WHERE test_flg = 1 OR missing_values > 0
"""
