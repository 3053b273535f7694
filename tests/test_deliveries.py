"""Test ingestion of delivered files with malformed lines into the training table."""

import pytest
from riskfold.schema import TABLE_SCHEMAS, TRAIN_COMPANIES_SCHEMA
from riskfold.sources.deliveries import check_headers
from tests.portfolio import create_df

# All of these lines, including the corrupt ones, are synthetic test data.
HEADER = "default_12m;record_id;note;ar_revenue;ar_revenue;ul_staff_range\r"
STATUS_BY_LINE = {
    "1;7;x;.5;junk; [1-100]\r": "ok",
    "0;008;;-12.E+1": "ok",
    "NA;9;;N/A;;null": "ok",
    "0;7;;12.": "ok",
    "0;1;;1;1;a;b": "too_many_fields",
    HEADER: "bad_id",
    "2;;;x": "bad_id",
    "0;1234567890123456789": "bad_id",
    "0;١٢": "bad_id",
    "0;5\r\r": "bad_id",
    "1.0;5;;x": "bad_label",
    "0;5;;1e999": "bad_number",
    "0;5;;inf": "bad_number",
    "0;5;; 1": "bad_number",
    "0;5;;1d": "bad_number",
    "0;5;;" + "1" * 50_000 + "x": "bad_number",
}
FILES = {
    "a_train.csv": [HEADER, "", "\r", *STATUS_BY_LINE],
    "b_train.csv": ["record_id;default_12m", "8;1"],
    "c_test.csv": ["record_id;default_12m;Ar_Revenue", "8;0;3"],
    "d_train.csv": [None, "1;1"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (file_name, line_no, text)
        for file_name, file_lines in FILES.items()
        for line_no, text in enumerate(file_lines, start=1)
        if text is not None
    ]
    return create_df(spark, rows, TABLE_SCHEMAS["company_file_lines"])


def test_header_validation_requires_exact_column_names(lines):
    checks_by_file = {row.file_name: row for row in check_headers(lines).collect()}
    assert checks_by_file["a_train.csv"].data_lines == len(STATUS_BY_LINE)
    assert checks_by_file["c_test.csv"].unknown_columns == ["Ar_Revenue", "default_12m"]
    assert not checks_by_file["d_train.csv"].has_header
    assert checks_by_file["d_train.csv"].absent_columns == sorted(
        TRAIN_COMPANIES_SCHEMA.names
    )
