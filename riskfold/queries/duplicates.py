"""Queries that detect and deduplicate companies appearing under multiple record IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.functions.decisions import segment
from riskfold.operators.duplicates import (
    summarize_groups,
    approx_count_companies,
    deduplicate_keep_last,
    with_group_id,
)
from riskfold.queries.populations import read_train_test, read_train
from riskfold.queries.sql_parts import (
    ATTRIBUTES_SQL,
    COMPANIES_SQL,
    GROUP_COLUMNS_SQL,
    TRAIN_SQL,
)
from riskfold.schema import ATTRIBUTES, RECORD_KEY, STAFF_RANGE, TEST_FLAG


def drop_duplicate_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the training set, keeping the last record for each company."""
    return deduplicate_keep_last(read_train(spark, sf_dir))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each record a dense duplicate group ID. Groups never span train and test."""
    group_ids_df = with_group_id(
        read_train_test(spark, sf_dir), [*ATTRIBUTES, TEST_FLAG]
    )
    return group_ids_df.select(*RECORD_KEY, "duplicates_group")


def duplicate_group_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records and defaults per company in the training set and flag conflicting labels."""
    return summarize_groups(read_train(spark, sf_dir))


def approx_company_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct companies per split and segment."""
    df = read_train_test(spark, sf_dir).withColumn("segment", segment())
    return approx_count_companies(df, [TEST_FLAG, "segment"])


DROP_DUPLICATE_COMPANIES_SQL = f"""
SELECT record_id, {ATTRIBUTES_SQL}, default_12m FROM {TRAIN_SQL}
QUALIFY record_id = max(record_id) OVER (PARTITION BY {ATTRIBUTES_SQL})
"""

_STAFF_ORDER_SQL = """ul_staff_range IS NOT NULL,
    coalesce(list_position(['[1-100]', '(100-500]', '> 500'], ul_staff_range), 4), ul_staff_range"""
_PROFILE_ORDER_SQL = ", ".join(
    _STAFF_ORDER_SQL if name == STAFF_RANGE else f"coalesce({name}, -1)"
    for name in ATTRIBUTES
)

DUPLICATE_GROUPS_SQL = f"""
SELECT test_flg, record_id,
    dense_rank() OVER (ORDER BY {_PROFILE_ORDER_SQL}, test_flg) - 1 AS duplicates_group
FROM {COMPANIES_SQL}
"""

DUPLICATE_GROUP_SIZES_SQL = f"""
SELECT min(record_id) AS first_record_id, max(record_id) AS last_record_id, count(*) AS records,
    sum(default_12m)::BIGINT AS defaults, count(DISTINCT default_12m) = 2 AS mixed_labels
FROM {TRAIN_SQL} GROUP BY {GROUP_COLUMNS_SQL}
"""
