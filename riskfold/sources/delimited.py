"""Read and write delimited files with headers: company records, model datasets and submissions.

Writers produce a directory of part files, each with a header, so that no single task has to hold
all rows. Readers accept either such a directory or a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from riskfold.functions.numeric import quoted
from riskfold.schema import SUBMISSION_SCHEMA
from riskfold.sources.storage import is_file

SEMICOLON = ";"
COMMA = ","

# Strings parsed as null, in addition to empty fields.
NULL_VALUES = ("NA", "N/A", "NaN", "nan", "null", "NULL")
NULL_VALUES_SQL = ", ".join(f"'{value}'" for value in NULL_VALUES)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = SEMICOLON,
    multiline: bool = False,
) -> DataFrame:
    """Read the columns in ``schema``, matching them to the header by name.

    Extra columns are ignored. A missing column, a malformed line or a value of the wrong type fails
    the job; use :mod:`riskfold.sources.deliveries` for files that need cleaning first.
    ``multiline`` allows line breaks in quoted fields, but makes the files non-splittable.
    """
    # A non-empty nullValue lets Spark distinguish a quoted empty string from an empty field.
    options = {
        **_CSV_OPTIONS,
        "sep": separator,
        "multiLine": multiline,
        "nullValue": "NA",
    }
    header_schema = spark.read.options(**options).csv(path).schema
    missing_cols = [name for name in schema.names if name not in header_schema.names]
    if missing_cols:
        raise ValueError(
            f"{path} lacks the columns {missing_cols}; its header has {header_schema.names}."
        )
    # Multiple files must all have the same header. A single file may also have unnamed columns.
    reader = spark.read.options(
        **options, enforceSchema=is_file(spark, path), mode="FAILFAST"
    )
    raw_df = reader.csv(path, header_schema)
    return raw_df.selectExpr(*map(_cast_field_sql, schema.fields))


def write_delimited(df: DataFrame, path: str, separator: str = SEMICOLON) -> None:
    """Write new delimited files that round-trip all values, including nulls and infinities."""
    df.write.options(**_CSV_OPTIONS, sep=separator).csv(path)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission with the header ``id;predict``. Any other header fails the job."""
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=SEMICOLON, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, SUBMISSION_SCHEMA)


def write_submission(predictions_df: DataFrame, path: str) -> None:
    """Write ``id;predict`` rows sorted by ascending id, both within and across part files."""
    write_delimited(predictions_df.select(*SUBMISSION_SCHEMA.names).orderBy("id"), path)


def _cast_field_sql(field: StructField) -> str:
    name = quoted(field.name)
    value_expr = f"if({name} IN ({NULL_VALUES_SQL}), NULL, {name})"
    return f"CAST({value_expr} AS {field.dataType.simpleString()}) AS {name}"
