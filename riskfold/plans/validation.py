"""Evaluate a learner on a stratified holdout set or with repeated cross-validation."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, isnull, lit, when, xxhash64

from riskfold.documents import to_document
from riskfold.functions.decisions import DEFAULT_CUTOFF
from riskfold.functions.hashing import uniform_draw
from riskfold.functions.numeric import quoted
from riskfold.models.learning import Fit, Learner, Model, num_scoring_partitions
from riskfold.models.store import ModelStore
from riskfold.operators.features import is_train, round_inputs, union_train_test
from riskfold.operators.fold_scores import average_scores
from riskfold.operators.metrics import Metric, roc_auc
from riskfold.operators.settings import SETTING_TYPES, count_fold_rows, with_settings
from riskfold.operators.splits import (
    HOLDOUT_FRACTION,
    GroupFolds,
    Splitter,
    with_holdout,
)
from riskfold.plans.reports import build_cross_validation_report
from riskfold.schema import BOOLEAN, INT, LABEL, LONG, RECORD_ID, TEST_FLAG, make_schema
from riskfold.session import map_jobs
from riskfold.sources.storage import materialize, new_temp_path, write_table
from riskfold.sources.tables import create_small_df

DEFAULT_SEED = 45657

# Increment between the model seeds of consecutive repeats.
SEED_STEP = 10

# Fold number of the single model fitted in holdout validation.
HOLDOUT_FOLD = 0

_FOLD_MODEL_SCHEMA = make_schema(
    repeat_no=INT, seed=INT, fold=INT, reused=BOOLEAN, heldout_rows=LONG
)
_RECORD_COLUMNS = (TEST_FLAG, RECORD_ID, "label", *SETTING_TYPES)


@dataclass(frozen=True)
class Validation:
    """Validation settings for a run.

    Each repeat uses the same folds with a different model seed. ``stopping_share`` is the fraction
    of a model's training rows reserved for early stopping. If ``None``, the held-out rows are used
    instead, which leaves more training data but makes their scores slightly optimistic.
    """

    cutoff: float = DEFAULT_CUTOFF
    holdout_share: float = HOLDOUT_FRACTION
    splitter: Splitter = GroupFolds()
    repeats: int = 3
    metric: Metric = roc_auc
    stopping_share: float | None = 0.2

    def seeds(self, base_seed: int) -> list[int]:
        """Return the model seed for each repeat."""
        return [base_seed + SEED_STEP * repeat for repeat in range(self.repeats)]

    def order(
        self, seed: int, fold: int, is_held_out: Column, num_folds: int = 1
    ) -> Fit:
        """Build a fit spec that excludes held-out and ``kicked`` rows from training."""
        train_filter = ~is_held_out & ~col("kicked")
        if self.stopping_share is None:
            return Fit(seed, fold, train_filter, stops_on=is_held_out, folds=num_folds)
        is_sampled = uniform_draw(seed, RECORD_ID, lit(fold)) < self.stopping_share
        return Fit(
            seed,
            fold,
            train_filter,
            stops_on=train_filter & is_sampled,
            folds=num_folds,
        )


def prepare_holdout_rows(
    train: DataFrame,
    inputs: Sequence[str],
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
    label: str = LABEL,
) -> DataFrame:
    """Prepare ``train`` for fitting and flag a stratified sample as ``is_holdout``."""
    return with_holdout(
        _prepare_training_rows(train, inputs, label), fraction, seed, "label"
    )


def fit_with_holdout(
    df: DataFrame,
    inputs: Sequence[str],
    learner: Learner,
    validation: Validation = Validation(stopping_share=None),
    seed: int = DEFAULT_SEED,
) -> Model:
    """Fit one model on the non-holdout rows from :func:`prepare_holdout_rows`."""
    spec = validation.order(seed, HOLDOUT_FOLD, col("is_holdout"))
    ((_, model),) = learner.fit_all(df, inputs, [spec])
    return model


def fit_on_all(
    train: DataFrame,
    inputs: Sequence[str],
    learner: Learner,
    seed: int = DEFAULT_SEED,
    label: str = LABEL,
) -> Model:
    """Fit one model without a holdout set. Early stopping, if used, still reserves some rows."""
    df = _prepare_training_rows(train, inputs, label).withColumn(
        "is_holdout", lit(False)
    )
    return fit_with_holdout(df, inputs, learner, Validation(), seed)


def score_holdout(df: DataFrame, model: Model) -> DataFrame:
    """Score the holdout rows from :func:`prepare_holdout_rows`.

    Returns ``record_id``, ``label`` and ``score``.
    """
    # Holdout rows are clustered at the start of each class, so balancing them requires a shuffle.
    holdout_df = df.filter("is_holdout")
    scored_df = model.transform(
        holdout_df.repartition(num_scoring_partitions(holdout_df), RECORD_ID)
    )
    return scored_df.selectExpr(RECORD_ID, "label", "probabilities[1] AS score")


def prepare_fold_rows(
    train: DataFrame, inputs: Sequence[str], splitter: Splitter, label: str = LABEL
) -> DataFrame:
    """Prepare ``train`` for fitting: assign each ``fold``, add settings and round the inputs."""
    folded = _prepare_training_rows(
        splitter.assign(train, label), inputs, label, "fold"
    )
    return round_inputs(folded, inputs)


def materialize_folds(
    train: DataFrame, inputs: Sequence[str], splitter: Splitter, label: str = LABEL
) -> DataFrame:
    """Materialize the result of :func:`prepare_fold_rows` so that it is computed only once."""
    return materialize(prepare_fold_rows(train, inputs, splitter, label), "folds")


def _prepare_training_rows(
    train: DataFrame, inputs: Sequence[str], label: str, *passthrough_columns: str
) -> DataFrame:
    training_exprs = [
        f"{quoted(label)} AS label",
        *SETTING_TYPES,
        "false AS is_holdout",
    ]
    return with_settings(train).selectExpr(
        RECORD_ID, *passthrough_columns, *training_exprs, *map(quoted, inputs)
    )


@dataclass(frozen=True)
class CrossValidationResult:
    """The result of :func:`cross_validate`.

    ``scores`` has one row per record and scoring model, with one ``pred_cl<k>`` column per class.
    ``reused`` holds the (seed, fold) pairs of the models that were loaded rather than fitted.
    """

    folded: DataFrame
    scores: DataFrame
    fold_counts: Sequence[dict[str, Any]]
    seeds: Sequence[int]
    reused: frozenset[tuple[int, int]]
    metric: Metric
    classes: int

    def predictions(self) -> DataFrame:
        """Return the mean class probabilities per record, with that of class 1 as ``score``.

        A training record keeps its ``fold`` and is averaged over that fold's models. A test record
        has a null fold and is averaged over all models.
        """
        scores_df = self.scores.withColumn("own_fold", when(is_train(), col("fold")))
        return (
            average_scores(
                scores_df,
                [*_RECORD_COLUMNS, "own_fold"],
                class_probability_columns(self.classes),
            )
            .withColumnRenamed("own_fold", "fold")
            .withColumn("score", col("pred_cl1"))
        )

    def out_of_fold(self) -> DataFrame:
        """Return each model's out-of-fold scores, with one-vs-rest labels for each ``class_no``.

        Binary problems include only class 1. Multiclass problems have a row for every class.
        """
        scored_classes = range(self.classes) if self.classes > 2 else [1]
        map_entries = ", ".join(
            f"{class_no}, pred_cl{class_no}" for class_no in scored_classes
        )
        oof_df = self.scores.filter(is_train())
        return oof_df.selectExpr(
            "*", f"explode(map({map_entries})) AS (class_no, score)"
        ).selectExpr(
            RECORD_ID,
            "repeat_no",
            "fold",
            "class_no",
            "score",
            "int(label = class_no) AS label",
            "score_weight AS weight",
            "in_mask",
        )

    def model_metrics(self) -> DataFrame:
        """Return ``reused``, ``heldout_rows`` and ``metric`` for each seed and fold."""
        model_rows = [
            (
                repeat_no,
                seed,
                counts["fold"],
                (seed, counts["fold"]) in self.reused,
                counts["heldout_rows"],
            )
            for repeat_no, seed in enumerate(self.seeds, start=1)
            for counts in self.fold_counts
        ]
        metrics_df = self.metric(self.out_of_fold(), ["repeat_no", "fold"])
        models_df = create_small_df(
            metrics_df.sparkSession, model_rows, _FOLD_MODEL_SCHEMA
        )
        return metrics_df.join(models_df, ["repeat_no", "fold"]).select(
            *_FOLD_MODEL_SCHEMA.names[1:], "metric"
        )

    def report(self) -> dict[str, Any]:
        """Report per-fold and pooled metrics for all rows and for the mask, plus fold sizes."""
        return {
            "metric": to_document(self.metric),
            **build_cross_validation_report(self.out_of_fold(), self.metric),
            "seeds": list(self.seeds),
            "fold_counts": list(self.fold_counts),
        }


def cross_validate(
    train: DataFrame,
    inputs: Sequence[str],
    learner: Learner,
    validation: Validation = Validation(),
    *,
    test: DataFrame | None = None,
    label: str = LABEL,
    classes: int = 2,
    seed: int = DEFAULT_SEED,
    models_folder: str | None = None,
    folded: DataFrame | None = None,
) -> CrossValidationResult:
    """Fit one model per fold and seed, and use it to score its held-out rows and all of ``test``.

    ``train`` must contain ``record_id``, the label, the inputs and any columns the splitter needs.
    The columns of :func:`~riskfold.operators.settings.with_settings` are optional. If
    ``models_folder`` is set, each model is saved as soon as it is fitted, and existing models are
    loaded instead of refitted, provided their training data and configuration are unchanged. Pass
    the result of :func:`materialize_folds` for ``train`` as ``folded`` to skip fold assignment.
    """
    spark = train.sparkSession
    if folded is None:
        folded = materialize_folds(train, inputs, validation.splitter, label)
    fold_counts = [
        row.asDict() for row in count_fold_rows(folded, label="label").collect()
    ]
    if len(fold_counts) < 2:
        raise ValueError("Cross-validation needs train rows in at least two folds.")
    seeds = validation.seeds(seed)
    specs = [
        validation.order(
            model_seed, counts["fold"], col("fold") == counts["fold"], len(fold_counts)
        )
        for model_seed in seeds
        for counts in fold_counts
    ]

    store = ModelStore(spark, models_folder) if models_folder else None
    if store:
        training_config = {"learner": learner, "inputs": inputs, "classes": classes}
        training_config["stopping_share"] = validation.stopping_share
        store.require_recipe(training_config | _compute_checksums(folded, inputs))
    saved_specs = [spec for spec in specs if store and store.has(spec.seed, spec.fold)]
    pending_specs = [spec for spec in specs if spec not in saved_specs]

    test_df = folded.limit(0) if test is None else round_inputs(test, inputs)
    records_df = union_train_test(
        folded, test_df.select(RECORD_ID, *map(quoted, inputs))
    )
    records_df = records_df.coalesce(num_scoring_partitions(records_df))
    scores_folder = new_temp_path(spark, "fold-scores")

    def write_model_scores(spec_and_model: tuple[Fit, Model | None]) -> DataFrame:
        """Load or save one model, then write its scores.

        Each model runs in a separate job so that no task has to hold all models in memory.
        """
        spec, model = spec_and_model
        if model is None:
            model = store.load(spec.seed, spec.fold)
        elif store:
            store.save(spec.seed, spec.fold, model)
        scored_df = _predict_fold(
            records_df, model, seeds.index(spec.seed) + 1, spec.fold, classes
        )
        return write_table(
            scored_df, posixpath.join(scores_folder, f"{spec.seed}-{spec.fold}")
        )

    models = chain(
        [(spec, None) for spec in saved_specs],
        (
            learner.fit_all(folded, inputs, pending_specs, classes)
            if pending_specs
            else []
        ),
    )
    written_dfs = list(map_jobs(spark, write_model_scores, models))
    scores_df = spark.read.schema(written_dfs[0].schema).parquet(
        scores_folder, recursiveFileLookup=True
    )
    reused = frozenset((spec.seed, spec.fold) for spec in saved_specs)
    return CrossValidationResult(
        folded, scores_df, fold_counts, seeds, reused, validation.metric, classes
    )


def class_probability_columns(classes: int) -> list[str]:
    """Return the probability column name for each class."""
    return [f"pred_cl{class_no}" for class_no in range(classes)]


def _compute_checksums(folded: DataFrame, inputs: Sequence[str]) -> dict[str, int]:
    """Compute order-independent checksums of all columns that can affect fitting."""
    column_groups = {
        "folds": ["fold", "label"],
        "input_values": inputs,
        "fit_weights": ["fit_weight"],
        "kicked_rows": ["kicked"],
    }

    def checksum(names: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so also hash null flags to capture which columns are null.
        values = [col(quoted(name)) for name in names]
        return bit_xor(xxhash64(RECORD_ID, *values, *map(isnull, values)))

    return dict(
        zip(column_groups, folded.agg(*map(checksum, column_groups.values())).first())
    )


def _predict_fold(
    records_df: DataFrame, model: Model, repeat_no: int, fold: int, classes: int
) -> DataFrame:
    """Predict class probabilities for the model's held-out fold and all test records."""
    return model.transform(
        records_df.filter(f"{TEST_FLAG} = 1 OR fold = {fold}")
    ).selectExpr(
        *_RECORD_COLUMNS,
        f"{repeat_no} AS repeat_no",
        f"{fold} AS fold",
        *[
            f"probabilities[{i}] AS {name}"
            for i, name in enumerate(class_probability_columns(classes))
        ],
    )
