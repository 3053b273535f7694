"""Load externally trained fold models into checkpoint tables.

Each folder holds one segment. A model is a ``<name>.model`` file containing a binary classifier in
LightGBM's text format. An optional ``<name>.csv`` holds its held-out rows, with the row index in
the first column and the features in named columns. The models are treated as the folds of a single
repeat, numbered in ascending name order.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    url_decode,
)

from riskfold.functions.numeric import number, quoted
from riskfold.schema import INT, LONG, MODEL_KEY, double_fields, make_schema
from riskfold.session import map_jobs
from riskfold.sources.storage import list_folder
from riskfold.sources.tables import create_small_df

_MODEL_SUFFIX = ".model"
_HELDOUT_SUFFIX = ".csv"

# Element types of the tree fields. Each field is a list with one entry per split or per leaf.
_TREE_FIELD_TYPES = {
    "split_feature": "int",
    "split_gain": "double",
    "threshold": "double",
    "decision_type": "int",
    "left_child": "int",
    "right_child": "int",
    "internal_count": "bigint",
    "leaf_value": "double",
    "leaf_count": "bigint",
}

# ``nodes`` lists splits first, then leaves, which the file numbers -1, -2 and so on. Decision types
# 8 and 10 route missing values right and left respectively; types 0 and 2 treat them as zero.
_NODES_SQL = """concat(
    transform(threshold, (bound, no) -> named_struct(
        'feature', feature_names[split_feature[no]],
        'threshold', bound,
        'missing_left', CASE
            WHEN decision_type[no] IN (0, 2) THEN bound >= 0
            WHEN decision_type[no] IN (8, 10) THEN decision_type[no] = 10
            ELSE raise_error('Splits on categories or on zero as missing are not supported.') END,
        'left_child', if(left_child[no] < 0, size(threshold) + ~left_child[no], left_child[no]),
        'right_child', if(right_child[no] < 0, size(threshold) + ~right_child[no], right_child[no]),
        'gain', split_gain[no], 'cover', internal_count[no], 'leaf_value', NULL
    )),
    transform(leaf_value, (value, no) -> named_struct(
        'feature', NULL, 'threshold', NULL, 'missing_left', NULL, 'left_child', NULL,
        'right_child', NULL, 'gain', NULL, 'cover', greatest(get(leaf_count, no), 1L),
        'leaf_value', value
    ))
)"""


def list_model_names(spark: SparkSession, folder: str) -> list[str]:
    """List the model names in ``folder`` in ascending order."""
    file_names = (
        name for name in list_folder(spark, folder) if name.endswith(_MODEL_SUFFIX)
    )
    return [name.removesuffix(_MODEL_SUFFIX) for name in file_names]


def read_model_inputs(spark: SparkSession, folder: str) -> list[str]:
    """Return the distinct feature names of the models in ``folder``, in first-seen order."""
    features_df = _read_model_texts(spark, folder).select(
        "fold", _extract_field_values("value", "feature_names")
    )
    return list(
        dict.fromkeys(
            name for _, names in sorted(features_df.collect()) for name in names
        )
    )


def read_model_files(spark: SparkSession, folder: str, segment: str) -> DataFrame:
    """Parse the trees of all models in ``folder`` into the ``model_trees`` schema."""
    models_df = _read_model_texts(spark, folder).select(
        *_model_key_columns(segment),
        _extract_field_values("value", "feature_names").alias("feature_names"),
        regexp_extract_all("value", lit(r"(?ms)^Tree=\d+$(.*?)^shrinkage=")).alias(
            "trees"
        ),
    )
    tree_cols = {
        name: _extract_field_values("tree", name).cast(f"array<{dtype}>")
        for name, dtype in _TREE_FIELD_TYPES.items()
    }
    return (
        models_df.select("*", posexplode("trees").alias("tree_no", "tree"))
        .withColumns(tree_cols)
        .select(*MODEL_KEY, "tree_no", expr(_NODES_SQL).alias("nodes"))
    )


def read_heldout_files(
    spark: SparkSession, folder: str, segment: str, inputs: Sequence[str]
) -> DataFrame:
    """Read the held-out rows of the models in ``folder`` into the ``heldout_sets`` schema."""

    def read_fold(fold: int) -> DataFrame:
        raw_df = spark.read.csv(
            posixpath.join(folder, fold_files[fold]), header=True, mode="FAILFAST"
        )
        row_id = col(quoted(raw_df.columns[0])).cast("long")
        return raw_df.select(row_id, lit(fold), *map(number, inputs))

    fold_files = {
        fold: name + _HELDOUT_SUFFIX
        for fold, name in enumerate(list_model_names(spark, folder), start=1)
    }
    existing_files = set(list_folder(spark, folder))
    fold_dfs = map_jobs(
        spark,
        read_fold,
        [fold for fold, name in fold_files.items() if name in existing_files],
    )
    empty_df = create_small_df(
        spark, [], make_schema(row_id=LONG, fold=INT, **double_fields(inputs))
    )
    heldout_df = reduce(DataFrame.union, fold_dfs, empty_df)
    return heldout_df.select(
        "row_id", *_model_key_columns(segment), *map(quoted, inputs)
    )


def _read_model_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per model, with its ``fold`` and the full file content as ``value``."""
    file_names = [name + _MODEL_SUFFIX for name in list_model_names(spark, folder)]
    if not file_names:
        raise FileNotFoundError(f"{folder} holds no {_MODEL_SUFFIX} file.")
    raw_df = spark.read.text(
        [posixpath.join(folder, name) for name in file_names], wholetext=True
    )
    # Spark URL-encodes file names but leaves "+" unescaped.
    decoded_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return raw_df.select(
        array_position(lit(file_names), decoded_name).cast("int").alias("fold"), "value"
    )


def _model_key_columns(segment: str) -> list[Column]:
    return [lit(segment).alias("segment"), lit(1).alias("repeat_no"), col("fold")]


def _extract_field_values(text_col: str, field_name: str) -> Column:
    """Extract the space-separated values of the ``<field_name>=...`` line in ``text_col``."""
    return array_remove(
        split(regexp_extract(text_col, rf"(?m)^{field_name}=(.*)$", 1), " "), ""
    )
