"""Parse and validate delivered company files, which may have varying headers and malformed lines.

The input is a table of raw lines: ``file_name``, ``line_no`` (1-based) and ``line_text``. Only each
file's header is joined to its lines, so a large file can be parsed in parallel by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from riskfold.functions.numeric import INFINITY, quoted
from riskfold.operators.joins import skew_aware_left_join
from riskfold.schema import (
    ATTRIBUTE_TYPES,
    LABEL,
    RECORD_ID,
    TEST_COMPANIES_SCHEMA,
    TRAIN_COMPANIES_SCHEMA,
)
from riskfold.sources.delimited import NULL_VALUES_SQL, SEMICOLON
from riskfold.sources.storage import checkpoint
from riskfold.sources.tables import ensure_parallelism

TRAIN_SUFFIX = "_train.csv"
TEST_SUFFIX = "_test.csv"
STATUS_OK = "ok"

_ID_PATTERN = r"^[0-9]{1,18}\z"
_NUMBER_PATTERN = r"^[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Report each file's header presence, data line count, and missing and unknown columns."""
    line_counts_df = lines_df.groupBy("file_name").agg(
        count_if(_is_data_line()).alias("data_lines")
    )
    actual = coalesce("header", array().cast("array<string>"))
    expected = when(
        col("file_name").endswith(TRAIN_SUFFIX),
        _text_array(*TRAIN_COMPANIES_SCHEMA.names),
    ).otherwise(_text_array(*TEST_COMPANIES_SCHEMA.names))
    return line_counts_df.join(_parse_headers(lines_df), "file_name", "left").select(
        "file_name",
        isnotnull("header").alias("has_header"),
        "data_lines",
        sort_array(array_except(expected, actual)).alias("absent_columns"),
        sort_array(array_except(actual, expected)).alias("unknown_columns"),
    )


def parse_lines(
    lines_df: DataFrame,
    attribute_types: Mapping[str, str] = ATTRIBUTE_TYPES,
    label_col: str = LABEL,
) -> DataFrame:
    """Parse each data line into a validation ``status`` and either a typed record or its raw text.

    The status is the first of ``no_header``, ``too_many_fields``, ``bad_id``, ``bad_label`` and
    ``bad_number`` that applies, otherwise ``ok``. The id, label and attributes (doubles or strings)
    are populated only for valid lines, and ``rejected_text`` only for invalid ones.
    """
    # Align every file to this column order. Numeric columns come first so they form one slice.
    numeric_cols = [
        name for name, dtype in attribute_types.items() if dtype == "double"
    ]
    column_order = list(
        dict.fromkeys([*numeric_cols, RECORD_ID, *attribute_types, label_col])
    )
    raw_exprs = {name: f"texts[{i}]" for i, name in enumerate(column_order)}
    # Map malformed numbers to infinity so that one check catches both them and overflows.
    numbers_expr = f"""transform(slice(texts, 1, {len(numeric_cols)}),
        text -> if(text NOT RLIKE r'{_NUMBER_PATTERN}', {INFINITY}, double(text)))"""
    status_expr = f"""CASE
        WHEN places IS NULL THEN 'no_header'
        WHEN size(fields) > width THEN 'too_many_fields'
        WHEN ({raw_exprs[RECORD_ID]} RLIKE r'{_ID_PATTERN}') IS NOT TRUE THEN 'bad_id'
        WHEN {raw_exprs[label_col]} NOT IN ('0', '1') THEN 'bad_label'
        WHEN exists(numbers, value -> abs(value) = {INFINITY}) THEN 'bad_number'
        ELSE '{STATUS_OK}' END"""
    value_exprs = raw_exprs | {
        name: f"numbers[{i}]" for i, name in enumerate(numeric_cols)
    }
    record_exprs = [
        f"CAST(if(status = '{STATUS_OK}', {value_exprs[name]}, NULL) AS {dtype}) AS {quoted(name)}"
        for name, dtype in {
            RECORD_ID: "bigint",
            **attribute_types,
            label_col: "int",
        }.items()
    ]
    return (
        _with_ordered_fields(lines_df, column_order)
        .withColumn("numbers", expr(numbers_expr))
        .withColumn("status", expr(status_expr))
        .selectExpr(
            "file_name",
            "line_no",
            "status",
            *record_exprs,
            f"if(status = '{STATUS_OK}', NULL, line_text) AS rejected_text",
        )
    )


def _with_ordered_fields(lines_df: DataFrame, column_order: Sequence[str]) -> DataFrame:
    """Split data lines into raw ``fields``, and add them as ``texts`` in ``column_order``."""
    layouts_df = _parse_headers(lines_df).select(
        "file_name",
        size("header").alias("width"),
        transform(
            _text_array(*column_order),
            lambda name: (array_position("header", name) - 1).cast("int"),
        ).alias("places"),
    )
    texts_expr = f"""transform(transform(places, place -> get(fields, place)),
        text -> if(text IN ('', {NULL_VALUES_SQL}), NULL, text))"""
    return (
        skew_aware_left_join(
            ensure_parallelism(lines_df.filter(_is_data_line())),
            checkpoint(layouts_df),
            key="file_name",
            row_id="line_no",
            key_sizes=lines_df.groupBy("file_name").agg(count("*").alias("size")),
        )
        .withColumn("fields", split(_line_without_cr(), SEMICOLON))
        .withColumn("texts", expr(texts_expr))
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    header_lines_df = lines_df.filter(col("line_no") == 1)
    return header_lines_df.select(
        "file_name", split(_line_without_cr(), SEMICOLON).alias("header")
    )


def _line_without_cr() -> Column:
    return regexp_replace("line_text", r"\r\z", "")


def _is_data_line() -> Column:
    return (col("line_no") > 1) & ~col("line_text").isin("", "\r")


def _text_array(*names: str) -> Column:
    return split(lit(SEMICOLON.join(names)), SEMICOLON)
