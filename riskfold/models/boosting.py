"""Newton-boosted trees with log loss and patience-based early stopping.

MLlib's ``GBTClassifier`` is binary-only and has no patience setting, so this module implements the
boosting loop and uses MLlib to grow each tree. Features are binned once, and rows are packed into
blocks to avoid per-row serialization. Each boosting round then works as follows:

1. A scan updates the margins, sums the losses, samples the round's rows and computes their Newton
   targets.
2. MLlib fits one tree to the targets, or one per class for multiclass models. The scan runs inside
   the job for the root node, so a round launches no Spark jobs beyond MLlib's own.
3. A model that has exhausted its patience is truncated to its best round.

Trees cannot distinguish rows with identical bins. Except in small tables, such rows within a block
are merged into a *cell*, which has one margin and is passed to MLlib as a single example with the
row count and mean target. Gains, leaf values and covers are unaffected.

Margins are checkpointed every few rounds, so recovering from a lost executor only replays the trees
added since then. Models train independently between checkpoints.
"""

from __future__ import annotations

import gc
import posixpath
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StructType

from riskfold.models.binning import Binning, Levels, input_values
from riskfold.models.growing import (
    TreeGrower,
    example_sql,
    make_leaf,
    build_stored_tree,
)
from riskfold.models.learning import (
    FITTED,
    WATCHED,
    Fit,
    derive_seed,
    max_concurrent_fits,
    learning_partitions,
    role_in,
)
from riskfold.models.trees import (
    Node,
    Tree,
    TreeArrays,
    matrix_to_arrow,
    arrow_to_matrix,
    compute_log_probabilities,
)
from riskfold.schema import (
    BOOLEAN,
    DOUBLE,
    INT,
    RECORD_ID,
    TREE_NODES_TYPE,
    make_schema,
)
from riskfold.session import map_jobs
from riskfold.sources.storage import RollingCheckpoint, read_json, write_json
from riskfold.sources.tables import create_small_df

# Lower bound on p(1 - p), the denominator of the Newton targets.
_MIN_HESSIAN = 1e-6

# Each task sends histograms at every tree level, so datasets smaller than this use a single task.
# Concurrent folds already keep the cores busy, so the threshold is multiplied by the fold count.
_MIN_ROWS_TO_PARALLELIZE = 18_000
_BATCHES_PER_BLOCK = 3

# Merging rows into cells has no benefit below this row count. Groups of at least this many
# identical rows are spread across all partitions to avoid skew.
_MIN_ROWS_TO_MERGE = 18_000

# Approximate number of merged rows that cost as much as one additional cell.
_MERGED_ROWS_PER_CELL = 8

# Well above a task's own object count, so a worker only calls gc.freeze() after loading libraries.
_MIN_OBJECTS_TO_FREEZE = 20_000

# Role of a training row that is sampled in the current round.
_SAMPLED = WATCHED + 1

_MODEL_FILE = "trees.json"
_TREE_SCHEMA = make_schema(tree_no=INT, nodes=TREE_NODES_TYPE)
_LOSS_CURVE_SCHEMA = make_schema(
    round_no=INT, fit_loss=DOUBLE, eval_loss=DOUBLE, is_best=BOOLEAN
)


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble truncated to its best round, with the mean losses of every round trained.

    A binary model has a single output, the log odds. A multiclass model has one output per class,
    with its trees interleaved by class. Categorical splits send the node's ``categories`` left and
    everything else right; ``levels`` lists the known values of each categorical feature.
    """

    inputs: Sequence[str]
    trees: Sequence[Tree]
    fit_losses: Sequence[float]
    eval_losses: Sequence[float]
    outputs: int = 1
    levels: Levels = field(default_factory=dict)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array column with one entry per class."""
        trees = [
            [self._with_category_places(node) for node in tree] for tree in self.trees
        ]
        ensembles = [
            TreeArrays.of(trees[i :: self.outputs], self.inputs)
            for i in range(self.outputs)
        ]

        @arrow_udf("array<double>")
        def predict_proba(features: pa.Array) -> pa.Array:
            margins = np.stack(
                [ensemble.margins(arrow_to_matrix(features)) for ensemble in ensembles]
            )
            return matrix_to_arrow(np.exp(compute_log_probabilities(margins)).T)

        features = input_values(rows, self.inputs, self.levels)
        return rows.withColumn("probabilities", predict_proba(features))

    def loss_curve(self, spark: SparkSession) -> DataFrame:
        """Return the losses per trained round; ``is_best`` marks the last round the model keeps."""
        round_losses = enumerate(
            zip_longest(self.fit_losses, self.eval_losses), start=1
        )
        best_round = len(self.trees) // self.outputs
        return create_small_df(
            spark,
            [(i, *losses, i == best_round) for i, losses in round_losses],
            _LOSS_CURVE_SCHEMA,
        )

    def tree_table(self, spark: SparkSession) -> DataFrame:
        """Return the trees as a DataFrame with ``tree_no`` and ``nodes`` columns."""
        if self.outputs > 1 or self.levels:
            raise ValueError(
                "A table of trees holds only models of two classes on numbers."
            )
        return create_small_df(spark, enumerate(self.trees), _TREE_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as a single JSON document."""
        write_json(spark, vars(self), posixpath.join(folder, _MODEL_FILE), indent=None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedModel:
        """Load a model written by :meth:`save`."""
        return cls(**read_json(spark, posixpath.join(folder, _MODEL_FILE)))

    def _with_category_places(self, node: Node) -> Node:
        if "categories" not in node:
            return node
        return node | {
            "categories": [*map(self.levels[node["feature"]].index, node["categories"])]
        }


class _RowBlock(NamedTuple):
    """A batch of rows stored as one Spark row. ``cells`` holds each row's cell index, ascending.

    ``roles`` and ``margins`` are specific to one model. ``bins`` and ``margins`` have one column
    per cell.
    """

    labels: np.ndarray
    weights: np.ndarray
    hashes: np.ndarray
    cells: np.ndarray
    bins: np.ndarray
    roles: np.ndarray
    margins: np.ndarray

    @classmethod
    def columns(cls, slot: int) -> list[str]:
        """Return a model's block column names. All but the last two are shared across models."""
        return [*cls._fields[:-2], *(f"{name}_{slot}" for name in cls._fields[-2:])]

    @classmethod
    def unpacked(
        cls, row: Mapping[str, pa.Buffer], slot: int, recent: _RecentTrees
    ) -> _RowBlock:
        """Deserialize a model's block and add the ``recent`` trees to each output's margins."""
        arrays = (
            np.frombuffer(row[name], dtype)
            for name, dtype in zip(cls.columns(slot), _BLOCK_DTYPES)
        )
        *row_arrays, cells, bins, roles, margins = arrays
        bins, updated_margins = (
            array.reshape(-1, cells[-1] + 1) for array in (bins, margins.copy())
        )
        for output_margins, trees in zip(updated_margins, recent):
            for tree in trees:
                TreeArrays(*tree).add_to(output_margins, bins.T)
        return cls(*row_arrays, cells, bins, roles, updated_margins)

    def packed(self, slot: int) -> dict[str, np.ndarray]:
        """Return the block's arrays in their storage dtypes, keyed by column name."""
        return dict(zip(self.columns(slot), map(np.asarray, self, _BLOCK_DTYPES)))


_BLOCK_DTYPES = (
    np.int32,
    np.float64,
    np.uint64,
    np.int32,
    np.int16,
    np.int8,
    np.float64,
)
_EXAMPLE_SCHEMA = make_schema(
    target=DOUBLE, bins=ArrayType(INT, False), weight=DOUBLE, rows=INT
)

# For each model output, the trees not yet included in the checkpointed margins.
_RecentTrees = Sequence[Sequence[tuple]]


class _OutputStats(NamedTuple):
    """A model's weighted losses, plus training totals for the next tree of one output."""

    fit_loss: float
    eval_loss: float
    rows: float
    gradient: float
    curvature: float


class _TreeRequest(NamedTuple):
    """Parameters for one tree: the model's slot and recent trees, and the sampling multiplier."""

    slot: int
    tree_no: int
    recent: _RecentTrees
    multiplier: int


class _DictAccumulatorParam(AccumulatorParam):
    """Merges dictionaries by key, so updates from retried tasks are idempotent."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        value1.update(value2)
        return value1


class _Scan(NamedTuple):
    """Training ``examples`` for one tree, with per-task totals accumulated in ``reports``."""

    examples: DataFrame
    reports: Accumulator
    keys: Sequence[tuple[int, int, int]]

    def totals(self) -> tuple[_OutputStats, np.ndarray]:
        """Return the stats summed over all rows and a mask of the bins the examples occupy."""
        # A retried task may read its examples from the cache and skip the accumulator update.
        if not all(key in self.reports.value for key in self.keys):
            self.examples.count()
        # Sum in partition order so the result is deterministic.
        sums, bin_masks = zip(*(self.reports.value.pop(key) for key in self.keys))
        return _OutputStats(*sum(sums).tolist()), np.unpackbits(
            np.bitwise_or.reduce(bin_masks), axis=1
        )


@dataclass
class _TrainingState:
    """State of a model during training, when its trees still split on bin indices.

    ``slot`` identifies its columns in the stored blocks, and ``priors`` holds the initial margin
    of each output.
    """

    fit: Fit
    slot: int
    priors: Sequence[float]
    fitted_weight: float
    watched_weight: float
    seen: Mapping[str, set[int]]
    trees: list[Tree] = field(default_factory=list)
    unstored: list[tuple] = field(default_factory=list)
    fit_losses: list[float] = field(default_factory=list)
    eval_losses: list[float] = field(default_factory=list)

    @property
    def outputs(self) -> int:
        """Number of trees added per round."""
        return len(self.priors)

    @property
    def rounds(self) -> int:
        """Number of completed rounds."""
        return len(self.trees) // self.outputs

    @property
    def best_round(self) -> int:
        """First round with the lowest validation loss, or the latest without validation rows."""
        return int(np.argmin(self.eval_losses)) + 1 if self.eval_losses else self.rounds

    @property
    def recent(self) -> _RecentTrees:
        """Trees added since the last checkpoint, grouped by output."""
        return [self.unstored[output :: self.outputs] for output in range(self.outputs)]

    def turns(self) -> list[_TreeRequest]:
        """Return the next round's requests. Sampling depends only on seed, round and record IDs."""
        odd_multiplier = (
            random.Random(f"rows/{self.fit.seed}/{self.rounds}").getrandbits(64) | 1
        )
        tree_numbers = range(len(self.trees), len(self.trees) + self.outputs)
        return [
            _TreeRequest(self.slot, tree_no, self.recent, odd_multiplier)
            for tree_no in tree_numbers
        ]

    def record(self, sums: _OutputStats) -> None:
        """Record the latest round's losses, unless they are already recorded."""
        if len(self.fit_losses) == self.rounds:
            return
        self.fit_losses.append(sums.fit_loss / self.fitted_weight)
        if self.watched_weight:
            self.eval_losses.append(sums.eval_loss / self.watched_weight)

    def finish(self, binning: Binning) -> BoostedModel:
        """Build the model at its best round, decoding bins and adding priors to the first trees."""

        def decode_node(node: Node, offset: float) -> Node:
            name = node["feature"]
            if name is None:
                return node | {"leaf_value": node["leaf_value"] + offset}
            if name in binning.levels:
                return node | {
                    "categories": [binning.levels[name][i] for i in node["categories"]]
                }
            return node | {"threshold": binning.upper_edge(name, node["threshold"])}

        trees_with_offsets = zip_longest(
            self.trees[: self.best_round * self.outputs], self.priors, fillvalue=0.0
        )
        trees = [
            [decode_node(node, offset) for node in tree]
            for tree, offset in trees_with_offsets
        ]
        losses = self.fit_losses, self.eval_losses
        return BoostedModel(
            list(binning.inputs), trees, *losses, self.outputs, binning.levels
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Boosted tree estimator with native support for missing and infinite feature values.

    Splits are chosen best-first, subject to ``max_depth`` and ``max_leaves``. Each tree samples
    ``row_share`` of the rows, and each split samples ``feature_share`` of the features. Features in
    ``categorical`` are split on sets of values, and unseen values are scored as missing. Training
    stops after ``patience`` consecutive rounds without a new best validation loss.

    MLlib caches a working copy of the rows for each tree being grown. At most ``parallel_fits``
    trees grow concurrently, or fewer if that already saturates the cluster.
    """

    learning_rate: float = 0.05
    max_depth: int = 6
    max_leaves: int = 32
    min_leaf_rows: int = 100
    row_share: float = 0.8
    feature_share: float = 0.8
    max_rounds: int = 2000
    patience: int = 100
    max_bins: int = 255
    categorical: Sequence[str] = ()
    checkpoint_every: int = 10
    parallel_fits: int = 16

    def fit_all(
        self,
        rows: DataFrame,
        inputs: Sequence[str],
        fit_specs: Sequence[Fit],
        classes: int = 2,
    ) -> Iterator[tuple[Fit, BoostedModel]]:
        """Train all models concurrently on one shared copy of the binned rows."""
        spark = rows.sparkSession
        eligible_df = rows.where("NOT (kicked OR is_holdout)")
        binning = Binning.fit(eligible_df, inputs, self.categorical, self.max_bins)
        grower = TreeGrower(
            spark, binning, self.max_depth, self.min_leaf_rows, self.feature_share
        )
        with RollingCheckpoint() as checkpoint:
            binned_df = checkpoint.replace(_bin_rows(rows, binning, fit_specs))
            active = _init_training_states(binned_df, fit_specs, classes, binning)
            min_rows = _MIN_ROWS_TO_PARALLELIZE * max(
                (spec.folds for spec in fit_specs), default=1
            )
            blocks_df = _to_blocks(
                binned_df, [model.priors for model in active], min_rows
            )
            reports = spark.sparkContext.accumulator({}, _DictAccumulatorParam())

            while active:
                # Unlike the checkpoint, the cache supports column pruning for each model.
                blocks_df = checkpoint.replace(blocks_df).persist()
                try:
                    parallelism = max_concurrent_fits(blocks_df, self.parallel_fits)
                    tree_parallelism = max(parallelism // len(active), 1)
                    train_model = partial(
                        self._advance,
                        blocks_df,
                        reports,
                        grower,
                        binning,
                        tree_parallelism,
                    )
                    list(map_jobs(spark, train_model, active, parallelism))
                finally:
                    blocks_df.unpersist()
                finished = [model for model in active if not self._goes_on(model)]
                active = list(filter(self._goes_on, active))
                recent = {model.slot: model.recent for model in active}
                blocks_df = blocks_df.mapInArrow(
                    partial(_repack_blocks, recent), _block_schema(recent)
                )
                yield from ((model.fit, model.finish(binning)) for model in finished)

    def _goes_on(self, model: _TrainingState) -> bool:
        return model.rounds < min(self.max_rounds, model.best_round + self.patience)

    def _advance(
        self,
        blocks_df: DataFrame,
        reports: Accumulator,
        grower: TreeGrower,
        binning: Binning,
        tree_parallelism: int,
        model: _TrainingState,
    ) -> None:
        """Train a model from the latest checkpoint until it stops or the next checkpoint is due."""
        model_df = blocks_df.select(*_RowBlock.columns(model.slot))
        num_partitions = blocks_df.rdd.getNumPartitions()
        bins_shape = (
            len(binning.inputs),
            max(map(binning.missing_bin, binning.inputs)) + 1,
        )

        def build_scan(turn: _TreeRequest) -> _Scan:
            sample_fn = partial(_scan, turn, self.row_share, bins_shape, reports)
            examples_df = model_df.mapInArrow(sample_fn, _EXAMPLE_SCHEMA).selectExpr(
                *example_sql(*_EXAMPLE_SCHEMA.names)
            )
            return _Scan(
                examples_df,
                reports,
                [(turn.slot, turn.tree_no, i) for i in range(num_partitions)],
            )

        def grow_tree(turn: _TreeRequest) -> tuple[Tree, _OutputStats]:
            scan = build_scan(turn)
            records = grower.grow(
                scan.examples, derive_seed(model.fit.seed, turn.tree_no)
            )
            sums, bin_mask = scan.totals()
            # A split needs enough rows for two leaves, and more rows than any feature has levels.
            if sums.rows <= max(
                2 * self.min_leaf_rows - 1, 1, *map(len, binning.levels.values())
            ):
                step = sums.gradient / sums.curvature if sums.curvature else 0.0
                return [make_leaf(self.learning_rate * step, int(sums.rows))], sums
            tree_params = self.max_leaves, self.learning_rate
            return (
                build_stored_tree(records, binning, model.seen, bin_mask, *tree_params),
                sums,
            )

        parallel_map = partial(
            map_jobs, blocks_df.sparkSession, parallel=tree_parallelism
        )
        map_fn = parallel_map if model.outputs > 1 else map
        model.unstored.clear()
        while self._goes_on(model):
            trees, sums = zip(*map_fn(grow_tree, model.turns()))
            model.record(sums[0])
            model.trees += trees
            model.unstored += [
                _to_binned_tree_arrays(tree, binning.inputs) for tree in trees
            ]
            # Losses normally come from the next tree's scan. Compute them now if training may stop.
            if not self._goes_on(model):
                model.record(build_scan(model.turns()[0]).totals()[0])
            if len(model.unstored) == self.checkpoint_every * model.outputs:
                return


def _bin_rows(rows: DataFrame, binning: Binning, fit_specs: Sequence[Fit]) -> DataFrame:
    """Select each row's ID, feature ``bins``, label, weight and ``roles`` in the fits."""
    return rows.select(
        RECORD_ID,
        binning.bins(rows).alias("bins"),
        col("label").cast("int"),
        "fit_weight",
        F.array(*map(role_in, fit_specs)).alias("roles"),
    )


def _to_blocks(
    binned_df: DataFrame, priors: Sequence[Sequence[float]], min_rows: int
) -> DataFrame:
    """Pack binned rows into blocks, partitioned and sorted only by their bins and record IDs."""
    effective_rows = binned_df.count()
    sort_keys = [RECORD_ID]
    merge = effective_rows >= _MIN_ROWS_TO_MERGE
    partition_key = col(RECORD_ID)
    if merge:
        bins_hash = xxhash64("bins")
        record_hash = xxhash64(RECORD_ID)
        key_counts_df = binned_df.groupBy(bins_hash.alias("key")).count()
        skewed_keys_expr = collect_list(
            when(col("count") >= _MIN_ROWS_TO_MERGE, col("key"))
        )
        skewed_keys, num_cells = key_counts_df.agg(skewed_keys_expr, count("*")).first()
        effective_rows = (
            num_cells + (effective_rows - num_cells) // _MERGED_ROWS_PER_CELL
        )
        sort_keys = ["bins", RECORD_ID]
        partition_key = when(bins_hash.isin(skewed_keys), record_hash).otherwise(
            bins_hash
        )
    partitioned_df = binned_df.repartition(
        learning_partitions(effective_rows, min_rows), partition_key
    )
    hashed_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "hash", xxhash64(RECORD_ID)
    )
    schema = _block_schema(range(len(priors)))
    return hashed_df.drop(RECORD_ID).mapInArrow(
        partial(_pack_blocks, priors, merge), schema
    )


def _block_schema(slots: Iterable[int]) -> StructType:
    return make_schema(
        **{name: BinaryType() for slot in slots for name in _RowBlock.columns(slot)}
    )


def _init_training_states(
    binned_df: DataFrame, fit_specs: Sequence[Fit], classes: int, binning: Binning
) -> list[_TrainingState]:
    """Initialize each model with the weighted class priors of its training rows."""
    seen_bin_exprs = [
        collect_set(col("bins")[binning.inputs.index(name)]) for name in binning.levels
    ]
    totals_df = (
        binned_df.select(
            posexplode("roles").alias("slot", "role"), "label", "fit_weight", "bins"
        )
        .groupBy(
            "slot", "role", expr(f"if(label BETWEEN 0 AND {classes - 1}, label, NULL)")
        )
        .agg(_deterministic_sum("fit_weight"), *seen_bin_exprs)
    )
    weights = np.zeros((len(fit_specs), WATCHED + 1, classes))
    seen_bins = [{name: set() for name in binning.levels} for _ in fit_specs]
    for slot, role, label, weight, *bin_sets in totals_df.collect():
        if label is None:
            raise ValueError(f"Every label must be a class from 0 to {classes - 1}.")
        weights[slot, role, label] = weight
        for name, bin_set in zip(binning.levels, bin_sets if role == FITTED else ()):
            seen_bins[slot][name].update(bin_set)

    models = []
    for slot, spec in enumerate(fit_specs):
        _, train_weight, eval_weight = weights[slot].sum(axis=1).tolist()
        if not train_weight:
            raise ValueError(f"Fold {spec.fold} leaves no rows to fit on.")
        log_priors = np.log(
            np.maximum(weights[slot, FITTED] / train_weight, _MIN_HESSIAN)
        )
        priors = (log_priors if classes > 2 else np.diff(log_priors)).tolist()
        models.append(
            _TrainingState(
                spec, slot, priors, train_weight, eval_weight, seen_bins[slot]
            )
        )
    return models


def _scan(
    turn: _TreeRequest,
    row_share: float,
    bins_shape: tuple[int, int],
    reports: Accumulator,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the sampled cells with their Newton targets and add the task's totals to ``reports``."""
    _freeze_gc()
    sums = np.zeros(len(_OutputStats._fields))
    bin_mask = np.zeros(bins_shape, bool)
    num_outputs = len(turn.recent)
    # Damp the step for multiclass models, because all margins are updated at once.
    damping = num_outputs / max(num_outputs - 1, 1)
    label = turn.tree_no % num_outputs if num_outputs > 1 else 1
    for row in _iter_stored_rows(batches):
        block = _RowBlock.unpacked(row, turn.slot, turn.recent)
        log_probs = compute_log_probabilities(block.margins)
        row_counts, role_weights = _aggregate_cells(
            block, turn, row_share, len(log_probs)
        )
        train_eval_weights = (
            role_weights[FITTED] + role_weights[_SAMPLED],
            role_weights[WATCHED],
        )
        losses = [-(w * log_probs).sum() for w in train_eval_weights]
        sampled_weight = role_weights[_SAMPLED].sum(axis=0)
        prob = np.exp(log_probs[label])
        label_rate = role_weights[_SAMPLED, label] / (
            sampled_weight + (row_counts == 0)
        )
        hessian = np.maximum(damping * prob * (1 - prob), _MIN_HESSIAN)
        target = (label_rate - prob) / hessian
        weight = sampled_weight * hessian
        terms = row_counts * (weight > 0), weight * target, weight
        sums += _OutputStats(*losses, *(term.sum() for term in terms))

        (sampled_idx,) = (weight > 0).nonzero()
        bins = block.bins.take(sampled_idx, axis=1)
        row_counts = row_counts[sampled_idx]
        for feature_mask, feature_bins in zip(bin_mask, bins):
            feature_mask[feature_bins.astype(np.intp)] = True
        bin_lists = matrix_to_arrow(np.ascontiguousarray(bins.T, np.int32))
        yield pa.record_batch(
            [
                target[sampled_idx],
                bin_lists,
                weight[sampled_idx] / row_counts,
                row_counts,
            ],
            _EXAMPLE_SCHEMA.names,
        )
    key = turn.slot, turn.tree_no, TaskContext.get().partitionId()
    reports.add({key: (sums, np.packbits(bin_mask, axis=1))})


def _freeze_gc() -> None:
    """Exclude the libraries loaded by this Python worker from garbage collection.

    Spark workers run garbage collection after every task. Traversing all pandas and Arrow objects
    costs as much as the scan itself, and training a model takes thousands of tasks.
    """
    if len(gc.get_objects()) > _MIN_OBJECTS_TO_FREEZE:
        gc.freeze()


def _aggregate_cells(
    block: _RowBlock, turn: _TreeRequest, row_share: float, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled row count per cell and the total weight by role, class and cell."""
    roles = block.roles
    num_cells = block.bins.shape[1]
    is_sampled = (roles == FITTED) & (
        block.hashes * np.uint64(turn.multiplier) <= row_share * 2.0**64
    )
    flat_idx = (
        (roles + is_sampled * (_SAMPLED - FITTED)) * classes + block.labels
    ) * num_cells + block.cells
    weights = np.bincount(flat_idx, block.weights, (_SAMPLED + 1) * classes * num_cells)
    return np.bincount(block.cells, is_sampled).astype(np.int32), weights.reshape(
        -1, classes, num_cells
    )


def _pack_blocks(
    priors: Sequence[Sequence[float]], merge: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack binned rows into blocks, with margins initialized to ``priors``.

    If ``merge`` is set, consecutive rows with identical bins share a cell.
    """
    for batch_group in batched(batches, _BATCHES_PER_BLOCK):
        table = pa.Table.from_batches(batch_group)
        row_arrays = [
            table[name].to_numpy() for name in ("label", "fit_weight", "hash")
        ]
        bins, roles = (
            arrow_to_matrix(table[name].combine_chunks()) for name in ("bins", "roles")
        )
        is_cell_start = np.ones(len(table), bool)
        if merge:
            is_cell_start[1:] = (bins[1:] != bins[:-1]).any(axis=1)
        shared_arrays, ones = (
            *row_arrays,
            is_cell_start.cumsum() - 1,
            bins[is_cell_start].T,
        ), np.ones(is_cell_start.sum())
        margins = (np.outer(model_priors, ones) for model_priors in priors)
        yield _serialize_blocks(
            enumerate(
                _RowBlock(*shared_arrays, *model_arrays)
                for model_arrays in zip(roles.T, margins)
            )
        )


def _repack_blocks(
    recent: Mapping[int, _RecentTrees], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rewrite the blocks of the active models, adding their ``recent`` trees to the margins."""
    for row in _iter_stored_rows(batches):
        yield _serialize_blocks(
            (slot, _RowBlock.unpacked(row, slot, trees))
            for slot, trees in recent.items()
        )


def _serialize_blocks(blocks: Iterable[tuple[int, _RowBlock]]) -> pa.RecordBatch:
    """Serialize ``(slot, block)`` pairs that cover the same rows into a single stored row."""
    columns = {
        name: array
        for slot, block in blocks
        for name, array in block.packed(slot).items()
    }
    return pa.record_batch({name: [array.tobytes()] for name, array in columns.items()})


def _iter_stored_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, pa.Buffer]]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield {
                name: scalar.as_buffer()
                for name, scalar in zip(batch.schema.names, row)
            }


def _to_binned_tree_arrays(tree: Tree, inputs: Sequence[str]) -> tuple:
    """Convert a tree to arrays, casting thresholds to the bins' dtype for fast comparison."""
    arrays = TreeArrays.of([tree], inputs)
    return tuple(arrays._replace(threshold=arrays.threshold.astype(np.int16)))


def _deterministic_sum(term: str) -> Column:
    """Sum doubles as decimals so the result does not depend on task completion order."""
    return expr(f"double(sum(CAST({term} AS DECIMAL(38, 15))))")
