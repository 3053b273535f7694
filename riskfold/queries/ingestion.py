"""Queries that validate and parse incoming company files and upsert them into the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.plans.ingestion import ingest_deliveries, upsert_deliveries
from riskfold.queries.populations import read_train
from riskfold.queries.sql_parts import ATTRIBUTES_SQL, TRAIN_SQL, expand_template
from riskfold.schema import (
    ATTRIBUTES,
    LABEL,
    NUMERIC_ATTRIBUTES,
    RECORD_ID,
    TRAIN_COMPANIES_SCHEMA,
)
from riskfold.sources.deliveries import check_headers
from riskfold.sources.storage import new_temp_path
from riskfold.sources.tables import read_table


def check_file_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the missing and unexpected columns in each delivered file's header."""
    return check_headers(_read_file_lines(spark, sf_dir))


def ingest_company_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each delivered line into a typed record, or report why it was quarantined."""
    parsed_df = ingest_deliveries(
        _read_file_lines(spark, sf_dir), output or new_temp_path(spark, "deliveries")
    )
    return parsed_df.drop("rejected_text")


def upsert_delivered_companies(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered records into the training set and return the merged table."""
    output = output or new_temp_path(spark, "train")
    merged_df = upsert_deliveries(
        read_train(spark, sf_dir), _read_file_lines(spark, sf_dir), output
    )
    return merged_df.selectExpr(RECORD_ID, "action", *ATTRIBUTES, LABEL)


def _read_file_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "company_file_lines")


_LINES_CTE = r"""
lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS line FROM company_file_lines
), headers AS (
    SELECT file_name, string_split(line, ';') AS names FROM lines WHERE line_no = 1
)"""

CHECK_FILE_SCHEMAS_SQL = f"""
WITH {_LINES_CTE}, files AS (
    SELECT file_name, count(*) FILTER (line_no > 1 AND line <> '') AS data_lines,
        ['record_id', {expand_template("'@'", ATTRIBUTES)}]
            || if(ends_with(file_name, '_train.csv'), ['default_12m'], []) AS expected
    FROM lines GROUP BY file_name
)
SELECT file_name, names IS NOT NULL AS has_header, data_lines,
    list_sort([x FOR x IN expected IF NOT list_contains(coalesce(names, []), x)]) AS absent_columns,
    list_sort(list_distinct([x FOR x IN coalesce(names, []) IF NOT list_contains(expected, x)]))
        AS unknown_columns
FROM files LEFT JOIN headers USING (file_name)
"""

_FIELD_TEMPLATE = "fields[list_position(names, '@')]"
_NULLABLE_TEXT_TEMPLATE = f"if({_FIELD_TEMPLATE} IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL'), NULL, {_FIELD_TEMPLATE}) AS @"
_BAD_NUMBER_TEMPLATE = r"""NOT regexp_full_match(@, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    OR (@ IS NOT NULL AND NOT coalesce(isfinite(TRY_CAST(@ AS DOUBLE)), false))"""
_TYPED_COLUMNS_SQL = ", ".join(
    f"if(status = 'ok', {field.name}, NULL)::{field.dataType.simpleString()} AS {field.name}"
    for field in TRAIN_COMPANIES_SCHEMA
)

INGEST_COMPANY_FILES_SQL = f"""
WITH {_LINES_CTE}, named AS (
    SELECT *, {expand_template(_NULLABLE_TEXT_TEMPLATE, TRAIN_COMPANIES_SCHEMA.names)}
    FROM (SELECT *, string_split(line, ';') AS fields FROM lines WHERE line_no > 1 AND line <> '')
    LEFT JOIN headers USING (file_name)
), judged AS (
    SELECT *, CASE
        WHEN names IS NULL THEN 'no_header'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN NOT regexp_full_match(coalesce(record_id, ''), '[0-9]{{1,18}}') THEN 'bad_id'
        WHEN default_12m NOT IN ('0', '1') THEN 'bad_label'
        WHEN {expand_template(_BAD_NUMBER_TEMPLATE, NUMERIC_ATTRIBUTES, " OR ")} THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM named
)
SELECT file_name, line_no, status, {_TYPED_COLUMNS_SQL} FROM judged
"""

UPSERT_DELIVERED_COMPANIES_SQL = f"""
WITH changes AS (
    SELECT * FROM ({INGEST_COMPANY_FILES_SQL})
    WHERE ends_with(file_name, '_train.csv') AND status = 'ok' AND default_12m IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT record_id,
    if(record_id IN (SELECT record_id FROM train_companies), 'updated', 'inserted') AS action,
    {ATTRIBUTES_SQL}, default_12m
FROM changes
UNION ALL
SELECT record_id, 'kept', {ATTRIBUTES_SQL}, default_12m
FROM {TRAIN_SQL} ANTI JOIN changes USING (record_id)
"""
