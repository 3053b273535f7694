"""Inference with a model checkpoint: a table of trees for all segments' boosted fold models.

Model size is independent of data size, so the models are broadcast once, after a size check. Rows
are then scored and explained within their partitions, with no join to the trees and no shuffle, and
a segment's models are averaged per row. Streaming DataFrames are also supported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    row_number,
)

from riskfold.functions.decisions import (
    lookup_by_segment,
    names_by_segment,
    predict,
    segment_cutoff,
)
from riskfold.functions.numeric import numeric_array
from riskfold.models.shapley import ShapleyTables
from riskfold.models.trees import (
    TreeArrays,
    arrow_to_matrix,
    log_loss_from_margins,
    probability,
)
from riskfold.operators.features import with_model_inputs
from riskfold.schema import (
    DOUBLE,
    INT,
    LABEL,
    LONG,
    MODEL_KEY,
    SEGMENT_INPUTS,
    STRING,
    make_schema,
)
from riskfold.sources.tables import to_arrow_table

# Broadcast size limit. Two segments of 15 models with 2000 rounds each have 60,000 trees.
MAX_TREES = 100_000

_STAGED_LOSS_SCHEMA = make_schema(
    segment=STRING, repeat_no=INT, fold=INT, tree_no=INT, loss=DOUBLE, rows=LONG
)


def sort_by_model(df: DataFrame, key_cols: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Sort within partitions, without a shuffle, so that rows are batched by model."""
    return df.sortWithinPartitions(*key_cols)


class SavedModels:
    """Models from a table with ``segment``, ``repeat_no``, ``fold``, ``tree_no`` and ``nodes``.

    Methods that return a Column expect rows with ``segment`` and the model ``inputs``. Their
    ``key_cols`` argument lists the columns used to match rows to models.
    """

    def __init__(
        self,
        trees: DataFrame,
        segment_inputs: Mapping[str, Sequence[str]] = SEGMENT_INPUTS,
    ):
        sort_cols = [*MODEL_KEY, "tree_no"]
        selected_df = trees.where(col("segment").isin(*segment_inputs)).select(
            *sort_cols, "nodes"
        )
        table = selected_df.limit(MAX_TREES + 1).toArrow()
        if len(table) > MAX_TREES:
            raise ValueError(
                f"A checkpoint of over {MAX_TREES} trees is too large to broadcast."
            )
        table = table.sort_by([(name, "ascending") for name in sort_cols])
        model_groups = (
            table.select(sort_cols).to_pandas().groupby(list(MODEL_KEY))["tree_no"]
        )
        nodes = table["nodes"].combine_chunks()

        self.segment_inputs = segment_inputs
        self.inputs = tuple(
            dict.fromkeys(n for names in segment_inputs.values() for n in names)
        )
        self._tree_numbers = {key: group.tolist() for key, group in model_groups}
        self._arrays = trees.sparkSession.sparkContext.broadcast(
            {
                key: tuple(
                    TreeArrays.of(
                        nodes.take(group.index.to_numpy()), segment_inputs[key[0]]
                    )
                )
                for key, group in model_groups
            }
        )

    def decide(self, companies_df: DataFrame) -> DataFrame:
        """Add ``segment``, its model count (``models``), the mean ``score`` and ``predict``."""
        return self.decide_on_inputs(with_model_inputs(companies_df, self.inputs))

    def decide_on_inputs(self, df: DataFrame) -> DataFrame:
        """Like :meth:`decide`, for a DataFrame that already has the segment and input columns."""
        counts = {
            name: lit(len(keys)) for name, keys in self._models_by(["segment"]).items()
        }
        return df.withColumns(
            {
                "models": coalesce(lookup_by_segment(counts), lit(0)),
                "score": self.mean_score(),
            }
        ).withColumn("predict", predict(segment_cutoff()))

    def has_model(self, key_cols: Sequence[str] = MODEL_KEY) -> Column:
        """Return whether any model matches the row."""
        return _model_key(key_cols).isin(*self._models_by(key_cols))

    def mean_score(self, key_cols: Sequence[str] = ("segment",)) -> Column:
        """Return the mean probability of default over matching models, or null if none match."""
        return self._mean(key_cols, of_margins=False)

    def margin(self) -> Column:
        """Return the margin from the model matching the row's full key, or null if none matches."""
        return self._mean(MODEL_KEY, of_margins=True)

    def input_names(self) -> Column:
        """Return the input feature names for the row's segment."""
        return names_by_segment(self.segment_inputs)

    def input_values(self) -> Column:
        """Return the row's feature values, in the same order as :meth:`input_names`."""
        return lookup_by_segment(
            {
                name: numeric_array(inputs)
                for name, inputs in self.segment_inputs.items()
            }
        )

    def shapley_values(self, key_cols: Sequence[str] = MODEL_KEY) -> Column:
        """Return per-feature ``attributions`` and ``base_value`` from the first matching model.

        Every row must have a matching model.
        """
        arrays = self._arrays
        models = self._models_by(key_cols)

        @arrow_udf("struct<attributions: array<double>, base_value: double>")
        def explain(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            get_tables = cache(
                lambda key: ShapleyTables(TreeArrays(*arrays.value[models[key][0]]))
            )
            for keys, values in batches:
                offsets = np.cumsum(
                    [0, *values.value_lengths().to_numpy()], dtype=np.int32
                )
                attributions = np.zeros(offsets[-1])
                base_values = np.zeros(len(keys))
                for key, indices, matrix in _split_by_key(keys, values):
                    flat_indices = offsets[indices, None] + np.arange(matrix.shape[1])
                    attributions[flat_indices] = get_tables(key).attributions(matrix)
                    base_values[indices] = get_tables(key).base_value
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(offsets, attributions), base_values],
                    ["attributions", "base_value"],
                )

        # Mark as nondeterministic so the optimiser never copies this expensive UDF into a filter.
        return explain.asNondeterministic()(_model_key(key_cols), self.input_values())

    def staged_losses(self, train_df: DataFrame) -> DataFrame:
        """Compute each model's ``log_loss`` on its segment after each tree, and flag ``is_best``.

        Losses are pre-aggregated per partition, so each task emits one sum per tree rather than
        one loss per row and tree.
        """
        arrays = self._arrays
        tree_numbers = self._tree_numbers
        models = self._models_by(["segment"])

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            losses = defaultdict(float)
            counts = defaultdict(int)
            for batch in batches:
                for segment, indices, matrix in _split_by_key(
                    batch["segment"], batch["values"]
                ):
                    labels = batch[LABEL].to_numpy()[indices]
                    for key in models[segment]:
                        losses[key] += _compute_staged_losses(
                            TreeArrays(*arrays.value[key]), matrix, labels
                        )
                        counts[key] += len(indices)
            partial_sums = [
                (*key, tree_no, loss, counts[key])
                for key in losses
                for tree_no, loss in zip(tree_numbers[key], losses[key])
            ]
            yield from to_arrow_table(partial_sums, _STAGED_LOSS_SCHEMA).to_batches()

        # Decimal sums are order-independent, so a tree with no effect ties with the previous one.
        mean_loss = expr("double(sum(CAST(loss AS DECIMAL(28, 15)))) / sum(rows)")
        loss_window = Window.partitionBy(*MODEL_KEY).orderBy("log_loss", "tree_no")
        return (
            with_model_inputs(train_df, self.inputs)
            .where(self.has_model(["segment"]))
            .select("segment", self.input_values().alias("values"), LABEL)
            .mapInArrow(sum_partition, _STAGED_LOSS_SCHEMA)
            .groupBy(*MODEL_KEY, "tree_no")
            .agg(mean_loss.alias("log_loss"))
            .withColumn("is_best", row_number().over(loss_window) == 1)
        )

    def _mean(self, key_cols: Sequence[str], of_margins: bool) -> Column:
        arrays = self._arrays
        models = self._models_by(key_cols)

        @arrow_udf("double")
        def mean(keys: pa.Array, values: pa.Array) -> pa.Array:
            result = np.full(len(keys), np.nan)
            for key, indices, matrix in _split_by_key(keys, values):
                if key in models:
                    margins = [
                        TreeArrays(*arrays.value[m]).margins(matrix)
                        for m in models[key]
                    ]
                    outputs = margins if of_margins else map(probability, margins)
                    result[indices] = sum(outputs) / len(margins)
            return pa.array(result, from_pandas=True)

        return mean(_model_key(key_cols), self.input_values())

    def _models_by(self, key_cols: Sequence[str]) -> dict[str, list[tuple]]:
        """Map each :func:`_model_key` value to the full keys of its models, in ascending order."""
        models = defaultdict(list)
        for key in self._tree_numbers:
            models[
                "/".join(str(key[MODEL_KEY.index(name)]) for name in key_cols)
            ].append(key)
        return dict(models)


def _model_key(key_cols: Sequence[str]) -> Column:
    return concat_ws("/", *key_cols)


def _split_by_key(
    keys: pa.Array, values: pa.Array
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Group a batch by key, yielding each key with its row indices and feature matrix."""
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    for code, key in enumerate(encoded.dictionary.to_pylist()):
        indices = np.flatnonzero(codes == code)
        group_values = values.take(indices)
        if group_values[0].is_valid:
            yield key, indices, arrow_to_matrix(group_values)


def _compute_staged_losses(
    trees: TreeArrays, values: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    margins, loss_sums = np.zeros(len(values)), []
    for leaf_indices in trees.leaves(values):
        margins += trees.value[leaf_indices]
        loss_sums.append(log_loss_from_margins(margins, labels).sum())
    return np.array(loss_sums)
