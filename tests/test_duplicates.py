"""Test how company records are matched for deduplication, grouping, group IDs and counts."""

from collections import defaultdict

import pytest

from riskfold.operators.duplicates import (
    summarize_groups,
    deduplicate_keep_last,
    with_group_id,
)
from riskfold.queries.duplicates import approx_company_counts
from riskfold.schema import NUMERIC_ATTRIBUTES
from tests.expected import present, segment_of
from tests.portfolio import NAN, create_df

PROFILE_COLUMNS = ["x", "y", "ul_staff_range"]


@pytest.fixture
def rows(spark):
    records = [
        (1, None, 0.0, "> 500", 0),
        (2, NAN, -0.0, "> 500", 1),
        (3, -1.0, 0.0, "> 500", 0),
        (4, 0.0, None, "> 500", 0),
        (5, 0.0, None, "[1-100]", 0),
        (6, 0.0, None, "", 0),
        (7, 0.0, None, None, 0),
        (8, 0.0, NAN, None, 0),
    ]
    schema = (
        "record_id long, x double, y double, ul_staff_range string, default_12m int"
    )
    return create_df(spark, reversed(records), schema)


def test_deduplication_keeps_last_record_and_distinguishes_minus_one_from_missing(rows):
    deduped_df = deduplicate_keep_last(rows, PROFILE_COLUMNS)
    labels = {row.record_id: row.default_12m for row in deduped_df.collect()}
    assert labels == {2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 8: 0}
    assert sorted(
        deduplicate_keep_last(deduped_df, PROFILE_COLUMNS).collect()
    ) == sorted(deduped_df.collect())


def test_grouping_treats_missing_as_minus_one(rows):
    duplicate_groups_df = summarize_groups(rows, PROFILE_COLUMNS).filter("records > 1")
    assert sorted(duplicate_groups_df.collect()) == [
        (1, 3, 3, 1, True),
        (7, 8, 2, 0, False),
    ]


def test_group_ids_follow_profile_order_with_staff_ranges_sorted_by_size(
    rows, large_table_paths
):
    result_df = with_group_id(rows, PROFILE_COLUMNS).orderBy("record_id")
    assert [row.duplicates_group for row in result_df.collect()] == [
        0,
        0,
        0,
        3,
        2,
        4,
        1,
        1,
    ]


def test_approx_company_counts_are_close_to_exact_counts(spark, portfolio):
    profiles = defaultdict(list)
    for is_test, table in enumerate([portfolio.train, portfolio.test]):
        for row in table:
            values = [
                -1 if present(x) is None else x
                for x in map(row.get, NUMERIC_ATTRIBUTES)
            ]
            profiles[is_test, segment_of(row)].append((*values, row["ul_staff_range"]))
    actual = approx_company_counts(spark, portfolio.folder).collect()
    assert len(actual) == len(profiles)
    for is_test, segment, record_count, company_count in actual:
        assert record_count == len(profiles[is_test, segment])
        assert company_count == pytest.approx(
            len(set(profiles[is_test, segment])), rel=0.02
        )
