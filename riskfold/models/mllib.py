"""Learners backed by MLlib: random forest, logistic regression and a generic classifier wrapper."""

from __future__ import annotations

import math
import pkgutil
import posixpath
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, struct

from riskfold.documents import from_document, get_import_path, to_document
from riskfold.functions.numeric import number_sql, quoted
from riskfold.models.learning import (
    MIN_ROWS_TO_PARALLELIZE,
    Fit,
    derive_seed,
    max_concurrent_fits,
    repartition_for_training,
)
from riskfold.operators.features import replace_infinite
from riskfold.operators.preprocessing import (
    MedianImputer,
    FittedPreprocessor,
    PreprocessingStep,
    fit_steps,
)
from riskfold.schema import RECORD_ID
from riskfold.session import PARALLEL_JOBS, map_jobs, run_concurrently
from riskfold.sources.storage import checkpoint, read_json, write_json

_L1_RATIOS = {"l1": 1.0, "l2": 0.0}
_METADATA_FILE = "fit.json"
_ROWS_PER_HISTOGRAM = 4
_SHALLOW_DEPTH = 8


class TreeBudget:
    """Limits the number of trees trained concurrently, as MLlib holds them all in driver memory."""

    def __init__(self) -> None:
        self.growing = 0
        self._changed = threading.Condition()

    @contextmanager
    def reserve(self, num_trees: int, limit: int) -> Iterator[None]:
        """Block until ``num_trees`` more fit within ``limit``, or no other trees are training."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self.growing or self.growing + num_trees <= limit
            )
            self.growing += num_trees
        try:
            yield
        finally:
            with self._changed:
                self.growing -= num_trees
                self._changed.notify_all()


# One budget covers the folds, seeds and holdouts of all runs, since they share driver memory.
TREE_BUDGET = TreeBudget()


@dataclass(frozen=True)
class MLlibModel:
    """Averages fitted ``classifiers``; the ``treatment`` preprocessor makes ``inputs`` finite."""

    inputs: Sequence[str]
    treatment: FittedPreprocessor
    classifiers: Sequence[ProbabilisticClassificationModel]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, leaving the input columns unchanged."""
        packed_df = df.withColumn("_row", struct("*"))
        scored_df = _with_features(packed_df, self.inputs, self.treatment).select(
            "_row", "features"
        )
        prob_cols = [f"_part_{i}" for i in range(len(self.classifiers))]
        for col_name, classifier in zip(prob_cols, self.classifiers):
            probabilities = vector_to_array(col(classifier.getProbabilityCol())).alias(
                col_name
            )
            scored_df = classifier.transform(scored_df).select(
                *scored_df.columns, probabilities
            )
        mean_exprs = [
            f"({' + '.join(f'{col_name}[{i}]' for col_name in prob_cols)}) / {len(prob_cols)}"
            for i in range(self.classifiers[0].numClasses)
        ]
        return scored_df.selectExpr(
            "_row.*", f"array({', '.join(mean_exprs)}) AS probabilities"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifiers in MLlib format, and the preprocessor in a JSON metadata file."""
        models = {f"classifier-{i}": model for i, model in enumerate(self.classifiers)}
        run_concurrently(
            spark, *[partial(models[n].save, posixpath.join(path, n)) for n in models]
        )
        metadata = {
            "inputs": self.inputs,
            "treatment": self.treatment,
            "classifiers": {
                name: get_import_path(type(model)) for name, model in models.items()
            },
        }
        write_json(spark, to_document(metadata), posixpath.join(path, _METADATA_FILE))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MLlibModel:
        """Load a model written by :meth:`save`."""
        metadata = from_document(read_json(spark, posixpath.join(path, _METADATA_FILE)))
        loaders = [
            partial(pkgutil.resolve_name(class_path).load, posixpath.join(path, name))
            for name, class_path in metadata["classifiers"].items()
        ]
        return cls(
            metadata["inputs"], metadata["treatment"], run_concurrently(spark, *loaders)
        )


@dataclass(frozen=True, kw_only=True)
class MLlibLearner(ABC):
    """Base learner that fits up to ``parallel_fits`` models concurrently, without early stopping.

    MLlib requires finite values. Infinite inputs are replaced with 0, the ``treatment`` steps are
    fitted on each spec's training rows, and any remaining missing values are filled with 0.
    """

    treatment: Sequence[PreprocessingStep] = (MedianImputer(),)
    parallel_fits: int = PARALLEL_JOBS

    @abstractmethod
    def estimators(self, examples_df: DataFrame, seed: int) -> list[Estimator]:
        """Return the estimators to fit on rows with ``features``, ``label`` and ``fit_weight``."""

    def room_to_fit(self) -> AbstractContextManager:
        """Return a context manager that blocks until there is capacity to fit another model."""
        return nullcontext()

    def min_rows_to_share(self) -> int:
        """Return the minimum row count at which a fit benefits from a second partition."""
        return MIN_ROWS_TO_PARALLELIZE

    def fit_all(
        self,
        df: DataFrame,
        inputs: Sequence[str],
        specs: Sequence[Fit],
        num_classes: int = 2,
    ) -> Iterator[tuple[Fit, MLlibModel]]:
        """Fit one model per spec, sharing a single checkpointed copy of the data."""
        spark = df.sparkSession
        # Declare the class count so the output size is fixed even if a spec's rows lack a class.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
        weighted_df = df.filter("fit_weight > 0").select(
            RECORD_ID,
            *map(quoted, inputs),
            col("label").cast("double").alias("label", metadata=label_metadata),
            "fit_weight",
            array(*[spec.learns_from for spec in specs]).alias("_used"),
        )
        shared_df = checkpoint(
            repartition_for_training(weighted_df, self.min_rows_to_share())
        )

        def fit_model(spec_idx: int) -> tuple[Fit, MLlibModel]:
            train_df = shared_df.filter(f"_used[{spec_idx}]")
            preprocessor = fit_steps(
                replace_infinite(train_df, 0.0, inputs), inputs, self.treatment
            )
            examples_df = _with_features(train_df, inputs, preprocessor)[
                "features", "label", "fit_weight"
            ]
            estimators = self.estimators(examples_df, specs[spec_idx].seed)
            with self.room_to_fit():
                classifiers = tuple(
                    map_jobs(spark, lambda est: est.fit(examples_df), estimators)
                )
            return specs[spec_idx], MLlibModel(tuple(inputs), preprocessor, classifiers)

        return map_jobs(
            spark,
            fit_model,
            range(len(specs)),
            max_concurrent_fits(shared_df, self.parallel_fits),
        )


@dataclass(frozen=True)
class RandomForest(MLlibLearner):
    """Random forest learner for binary or multiclass classification.

    Executors sit idle between the levels of a deep forest, so the trees are split into up to
    ``parts`` equal sub-forests that train concurrently. At most ``trees_in_flight`` trees train at
    once across all forests; a forest larger than that trains alone. ``max_memory_mb`` limits the
    histogram memory per task.
    """

    trees: int = 120
    max_depth: int = 15
    impurity: str = "gini"
    min_leaf_rows: int = 1
    max_bins: int = 32
    parts: int = 4
    trees_in_flight: int = 360
    max_memory_mb: int = 256

    def room_to_fit(self) -> AbstractContextManager:
        return TREE_BUDGET.reserve(self.trees, self.trees_in_flight)

    def min_rows_to_share(self) -> int:
        # Each task shuffles one histogram per node, no matter how few of the node's rows it holds.
        return max(MIN_ROWS_TO_PARALLELIZE, _ROWS_PER_HISTOGRAM * 2**self.max_depth)

    def estimators(self, examples_df: DataFrame, seed: int) -> list[Estimator]:
        num_subforests = math.gcd(self.trees, self.parts)
        return [
            RandomForestClassifier(
                weightCol="fit_weight",
                numTrees=self.trees // num_subforests,
                maxDepth=self.max_depth,
                impurity=self.impurity,
                minInstancesPerNode=self.min_leaf_rows,
                maxBins=self.max_bins,
                maxMemoryInMB=self.max_memory_mb,
                # Without the node ID cache, all partial trees are sent to every task at each level.
                # For shallow trees that is cheaper than caching two node IDs per row and tree.
                cacheNodeIds=self.max_depth > _SHALLOW_DEPTH,
                seed=derive_seed(seed, i),
            )
            for i in range(num_subforests)
        ]


@dataclass(frozen=True)
class Logistic(MLlibLearner):
    """Logistic regression that minimises ``c`` times the summed log loss plus a penalty.

    The penalty is the sum of the absolute coefficients (``l1``) or half the sum of their squares
    (``l2``). The intercept is not penalised, and MLlib's feature standardisation is disabled.
    """

    penalty: str = "l2"
    c: float = 1.0
    max_iterations: int = 200
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if self.penalty not in _L1_RATIOS:
            raise ValueError(f"The penalty is 'l1' or 'l2', not {self.penalty!r}.")

    def estimators(self, examples_df: DataFrame, seed: int) -> list[Estimator]:
        # MLlib regularises the mean loss rather than the sum, so rescale by the total weight.
        (total_weight,) = examples_df.agg(F.sum("fit_weight")).first()
        if not total_weight:
            raise ValueError("There are no rows to fit on.")
        regression = LogisticRegression(
            weightCol="fit_weight",
            regParam=1 / (self.c * total_weight),
            elasticNetParam=_L1_RATIOS[self.penalty],
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        return [regression]


@dataclass(frozen=True)
class GenericClassifier(MLlibLearner):
    """Wraps any probabilistic MLlib classifier, setting ``seed`` and ``weightCol`` if supported."""

    estimator: Estimator

    def estimators(self, examples_df: DataFrame, seed: int) -> list[Estimator]:
        params = {"seed": seed, "weightCol": "fit_weight"}
        supported = filter(self.estimator.hasParam, params)
        return [
            self.estimator.copy(
                {self.estimator.getParam(n): params[n] for n in supported}
            )
        ]


def _with_features(
    df: DataFrame, inputs: Sequence[str], preprocessor: FittedPreprocessor
) -> DataFrame:
    preprocessed_df = preprocessor.transform(replace_infinite(df, 0.0, inputs))
    values_sql = ", ".join(
        f"coalesce({number_sql(name)}, 0D)" for name in preprocessor.features
    )
    return preprocessed_df.withColumn(
        "features", array_to_vector(expr(f"array({values_sql})"))
    )
