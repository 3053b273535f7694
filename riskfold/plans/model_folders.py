"""Load externally trained models for scoring and explanation."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from riskfold.models.explanations import explain_heldout, per_input
from riskfold.models.saved import SavedModels
from riskfold.operators.features import require_columns, with_derived_features
from riskfold.plans.checkpoints import write_explanations
from riskfold.schema import RECORD_ID
from riskfold.sources.model_files import (
    list_model_names,
    read_heldout_files,
    read_model_files,
    read_model_inputs,
)


class ModelFolder:
    """The ``*.model`` files in a folder. The folder name is used as their ``segment``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.segment = posixpath.basename(folder.rstrip("/"))
        self.names = list_model_names(spark, folder)
        self.inputs = read_model_inputs(spark, folder)
        self.trees = read_model_files(spark, folder, self.segment)
        self._models = SavedModels(self.trees, {self.segment: self.inputs})

    def score(
        self, df: DataFrame, passthrough_columns: Sequence[str] = (RECORD_ID,)
    ) -> DataFrame:
        """Compute the mean ``score`` across all models.

        ``df`` must contain the model inputs or the company attributes they are derived from.
        """
        if not set(self.inputs) <= set(df.columns):
            df = with_derived_features(df)
        require_columns(self.inputs, df.columns)
        segment_df = df.withColumn("segment", lit(self.segment))
        return segment_df.select(
            *passthrough_columns, self._models.mean_score().alias("score")
        )

    def heldout_sets(self) -> DataFrame:
        """Read the held-out rows from the CSV files named after each model."""
        return read_heldout_files(self._spark, self._folder, self.segment, self.inputs)

    def attributions(self) -> DataFrame:
        """Return one attribution per held-out row and input, along with the ensemble mean score.

        Attributions come from the model that held the row out.
        """
        model_columns = {
            "model_name": element_at(lit(self.names), col("fold")),
            "ensemble_score": self._models.mean_score(),
        }
        explained_df = explain_heldout(
            self.heldout_sets().withColumns(model_columns), self._models
        )
        key_columns = ("segment", "model_name", "row_id")
        return per_input(
            explained_df, *key_columns, "base_value", "ensemble_score"
        ).select(*key_columns, "feature", "attribution", "base_value", "ensemble_score")

    def explain(self, output: str) -> dict[str, DataFrame]:
        """Write the model explanation tables to ``output`` and return them."""
        return write_explanations(self.heldout_sets(), self.trees, self._models, output)
