"""Tests for boosted trees and MLlib classifiers: fitting, row selection and early stopping."""

import gc
import math
import random
import threading
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql.functions import col, expr, lit

from riskfold.models import boosting
from riskfold.models.binning import Binning
from riskfold.models.boosting import BoostedModel, BoostedTrees
from riskfold.models.growing import TreeGrower, example_sql, feature_vector
from riskfold.models.learning import Fit, derive_seed, max_concurrent_fits
from riskfold.models.mllib import TREE_BUDGET, MLlibModel, RandomForest
from riskfold.operators.features import with_model_inputs
from riskfold.operators.splits import StratifiedFolds
from riskfold.plans.validation import (
    Validation,
    cross_validate,
    fit_with_holdout,
    fit_on_all,
    prepare_holdout_rows,
)
from riskfold.queries.populations import read_train
from riskfold.session import run_concurrently
from tests import expected
from tests.expected import records
from tests.portfolio import INF, NAN, create_df

INPUTS = ("ogrn_age", "r_1_a", "ul_capital_sum")
EARLY_STOPPING_LEARNER = BoostedTrees(
    learning_rate=0.2, patience=8, min_leaf_rows=40, max_leaves=8
)


def create_training_df(spark, examples, feature_ddl):
    indexed_rows = [(i, *example) for i, example in enumerate(examples)]
    df = create_df(spark, indexed_rows, f"record_id long, {feature_ddl}, label int")
    return df.selectExpr(
        "*", "1D AS fit_weight", "false AS kicked", "false AS is_holdout"
    )


@pytest.fixture(scope="module")
def rows(spark, portfolio):
    return prepare_holdout_rows(
        with_model_inputs(read_train(spark, portfolio.folder), INPUTS), INPUTS
    )


@pytest.fixture(scope="module")
def boosted(rows):
    return fit_with_holdout(rows, INPUTS, EARLY_STOPPING_LEARNER)


def test_early_stopping_respects_patience_and_keeps_best_round(boosted):
    best_round = int(np.argmin(boosted.eval_losses)) + 1
    assert len(boosted.trees) == best_round
    assert len(boosted.eval_losses) == best_round + EARLY_STOPPING_LEARNER.patience


def test_recorded_losses_and_covers_match_stored_trees(rows, boosted):
    holdout_rows, train_rows = (
        records(rows.filter(condition))
        for condition in ("is_holdout", "NOT is_holdout")
    )
    for rounds in (1, len(boosted.trees)):
        for subset, losses in (
            (train_rows, boosted.fit_losses),
            (holdout_rows, boosted.eval_losses),
        ):
            scores = [
                (expected.score(boosted.trees[:rounds], row), row["label"])
                for row in subset
            ]
            mean_loss = np.mean(
                [-math.log(score if label else 1 - score) for score, label in scores]
            )
            assert losses[rounds - 1] == pytest.approx(mean_loss, rel=1e-9)
    for nodes in boosted.trees:
        leaf_covers = [node["cover"] for node in nodes if node["feature"] is None]
        assert (
            sum(leaf_covers)
            == nodes[0]["cover"]
            == pytest.approx(0.8 * len(train_rows), rel=0.06)
        )
        assert (
            len(leaf_covers) <= EARLY_STOPPING_LEARNER.max_leaves
            and min(leaf_covers) >= EARLY_STOPPING_LEARNER.min_leaf_rows
        )


def test_cache_eviction_during_training_does_not_change_model(
    spark, rows, boosted, monkeypatch
):
    original_grow = TreeGrower.grow

    def evict_cache_and_grow(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_grow(*args)

    monkeypatch.setattr(TreeGrower, "grow", evict_cache_and_grow)
    refitted = fit_with_holdout(rows, INPUTS, EARLY_STOPPING_LEARNER)
    assert refitted.eval_losses == pytest.approx(boosted.eval_losses, rel=1e-12)


def test_each_round_is_newton_step_with_weights_nans_and_infinities(spark):
    positive_weights = {NAN: 3.0, 1.0: 0.25, INF: 1.0}
    examples = [
        (x, y, w if y else 1.0) for x, w in positive_weights.items() for y in (0, 1)
    ] * 10
    df = create_df(
        spark, examples, "x double, label int, fit_weight double"
    ).selectExpr(
        "*",
        "monotonically_increasing_id() AS record_id",
        "false AS kicked",
        "false AS is_holdout",
    )
    learner = BoostedTrees(min_leaf_rows=1, row_share=1, max_rounds=9)
    model = fit_with_holdout(df, ["x"], learner)
    for value, weight in positive_weights.items():
        margin = math.log(4.25 / 3)
        for _ in range(9):
            score = 1 / (1 + math.exp(-margin))
            margin += 0.05 * (weight / (weight + 1) - score) / (score * (1 - score))
        assert expected.predict_margin(model.trees, {"x": value}) == pytest.approx(
            margin
        )


def test_boosting_handles_single_class_and_rejects_invalid_labels_or_empty_input(rows):
    learner = BoostedTrees(max_rounds=3)
    model = fit_with_holdout(rows.filter("label = 0"), INPUTS, learner)
    assert model.transform(rows).filter("probabilities[1] > 1e-5").isEmpty()
    with pytest.raises(ValueError, match="no rows to fit on"):
        fit_with_holdout(rows.filter("is_holdout"), INPUTS, learner)
    with pytest.raises(ValueError, match="from 0 to 1"):
        fit_with_holdout(rows.withColumn("label", col("label") * 2), INPUTS, learner)


def test_root_cover_equals_sampled_row_count_and_only_one_checkpoint_is_retained(
    spark, rows, monkeypatch
):
    original_grow = TreeGrower.grow
    row_counts = []
    checkpoints = []
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())

    def spy_grow(grower, examples, seed):
        row_counts.append(examples.count())
        checkpoints.append(frozenset(checkpoint_dir.iterdir()) - existing_checkpoints)
        return original_grow(grower, examples, seed)

    monkeypatch.setattr(TreeGrower, "grow", spy_grow)
    model = fit_with_holdout(
        rows, INPUTS, replace(EARLY_STOPPING_LEARNER, max_rounds=5, checkpoint_every=2)
    )
    assert [tree[0]["cover"] for tree in model.trees] == row_counts and len(
        set(row_counts)
    ) > 1
    assert [*map(len, checkpoints)] == [1] * 5 and len(set(checkpoints)) == 3
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints


@pytest.mark.parametrize(
    ("risky", "others"),
    [
        (1.0, [0.0]),
        (0.0, [1.0]),
        (-INF, [None, 1.0]),
        (INF, [NAN, 1.0]),
        (None, [INF, -INF]),
    ],
)
def test_rare_value_is_separated_from_frequent_neighbours(spark, risky, others):
    rng = random.Random(1)
    examples = [(risky, int(i % 10 > 0)) for i in range(200)]
    examples += [(rng.choice(others), int(i % 20 == 0)) for i in range(9800)]
    learner = BoostedTrees(learning_rate=0.35, max_rounds=2, max_bins=8)
    model = fit_with_holdout(
        create_training_df(spark, examples, "x double"), ["x"], learner
    )
    assert expected.score(model.trees, {"x": risky}) > 0.8
    assert all(expected.score(model.trees, {"x": other}) < 0.07 for other in others)


def test_duplicate_rows_are_merged_without_changing_trees(spark, monkeypatch):
    df = spark.range(160_000).selectExpr(
        "id AS record_id",
        "double(if(id < 120000, NULL, id % 20)) AS x",
        "int(pmod(hash(id), 30) < coalesce(x, 4)) AS label",
        "double(id % 7) AS fit_weight",
        "false AS kicked",
        "id % 11 = 0 AS is_holdout",
    )
    original_grow = TreeGrower.grow
    examples_per_tree = []

    def spy_grow(grower, examples, seed):
        examples_per_tree.append(
            examples.selectExpr("spark_partition_id()", "subsampleCounts[0]").collect()
        )
        return original_grow(grower, examples, seed)

    learner = BoostedTrees(max_rounds=3, max_depth=3, checkpoint_every=2)
    with monkeypatch.context() as patch:
        patch.setattr(TreeGrower, "grow", spy_grow)
        merged = fit_with_holdout(df, ["x"], learner)
    for tree, examples in zip(merged.trees, examples_per_tree, strict=True):
        partition_sizes = np.bincount(*zip(*examples))
        # One example per distinct value, plus one for nulls in each of 2 partitions x 3 blocks.
        assert len(examples) == 20 + 2 * 3
        assert (
            partition_sizes.max() < 0.7 * partition_sizes.sum()
            and partition_sizes.sum() == tree[0]["cover"]
        )

    monkeypatch.setattr(boosting, "_MIN_ROWS_TO_MERGE", math.inf)
    unmerged = fit_with_holdout(df, ["x"], learner)
    assert merged.trees == [
        [pytest.approx(node) for node in tree] for tree in unmerged.trees
    ]
    assert merged.fit_losses == pytest.approx(unmerged.fit_losses, rel=1e-12)
    assert merged.eval_losses == pytest.approx(unmerged.eval_losses, rel=1e-12)


def test_max_leaves_keeps_highest_gain_splits_regardless_of_depth(spark):
    rates = [0] * 3 + [1, 3, 9, 27, 81]
    examples = [
        (x * 1.0, int(i < rate)) for x, rate in enumerate(rates) for i in range(100)
    ]
    learner = BoostedTrees(max_leaves=4, max_rounds=1, row_share=1)
    (tree,) = fit_with_holdout(
        create_training_df(spark, examples, "x double"), ["x"], learner
    ).trees
    assert [math.floor(node["threshold"]) for node in tree if node["feature"]] == [
        6,
        5,
        4,
    ]
    base_rate = sum(rates) / 800
    assert tree[0]["gain"] == pytest.approx(
        (81 - 100 * base_rate) ** 2 / (base_rate * (1 - base_rate)) / 175
    )


def test_categorical_splits_use_sets_and_treat_unseen_values_as_missing(
    spark, tmp_path
):
    labels = {"a": 1, "b": 0, "c": 1, "C": 0, None: 0, "only watched": 1}
    df = create_training_df(spark, list(labels.items()) * 30, "x string")
    learner = BoostedTrees(
        max_leaves=2, min_leaf_rows=5, max_rounds=1, categorical=["x"]
    )
    ((_, model),) = learner.fit_all(
        df, ["x"], [Fit(1, 1, lit(True), df.x == "only watched")]
    )
    assert model.trees[0][0]["categories"] == ["a", "c"]

    model.save(spark, str(tmp_path))
    test_df = create_df(spark, zip([*labels, "new"]), "x string")
    scored_df = BoostedModel.load(spark, str(tmp_path)).transform(test_df)
    scores = {x: probabilities[1] for x, probabilities in scored_df.collect()}
    assert scores["a"] == scores["c"] > scores[None]
    assert {scores[x] for x in ("b", "C", "only watched", "new")} == {scores[None]}


def test_multiclass_boosting_takes_softmax_newton_steps(spark):
    counts = {0.0: [6, 3, 1], 1.0: [1, 2, 7]}
    examples = [
        (x, y)
        for x, class_counts in counts.items()
        for y in np.repeat(range(3), class_counts).tolist()
    ]
    df = create_training_df(spark, examples, "x double")
    fit_spec = Fit(1, 1, lit(True), lit(False))
    learner = BoostedTrees(
        learning_rate=0.3, min_leaf_rows=1, row_share=1, max_rounds=3
    )
    ((_, model),) = learner.fit_all(df, ["x"], [fit_spec], 3)
    for x, actual in model.transform(
        create_df(spark, zip(counts), "x double")
    ).collect():
        scores = np.array([7, 5, 8]) / 20
        for _ in range(3):
            residuals = np.array(counts[x]) / 10 - scores
            scores *= np.exp(0.3 * residuals / (1.5 * scores * (1 - scores)))
            scores /= scores.sum()
        assert actual == pytest.approx(scores)


def test_extracted_nodes_match_saved_mllib_tree(spark, rows, tmp_path):
    binning = Binning.fit(rows, INPUTS, [], 16)
    binned_df = rows.withColumn("bins", binning.bins(rows))
    tree = DecisionTreeRegressor().fit(
        binned_df.select(feature_vector("bins", binning), "label")
    )
    tree.save(str(tmp_path / "tree"))
    saved_nodes = (
        spark.read.parquet(str(tmp_path / "tree" / "data")).orderBy("id").collect()
    )
    extracted_nodes = TreeGrower(spark, binning, 5, 1, 1.0).records(tree._java_obj)
    assert (
        extracted_nodes == [node.asDict(recursive=True) for node in saved_nodes]
        and len(extracted_nodes) > 9
    )


def test_boosted_tree_runs_one_spark_job_per_level(spark, rows, monkeypatch):
    original_grow = TreeGrower.grow
    job_counts = []
    sc = spark.sparkContext

    def spy_grow(grower, examples, seed):
        sc.setJobGroup(f"tree-{seed}", "One boosted tree")
        nodes = original_grow(grower, examples, seed)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(f"tree-{seed}")))
        return nodes

    monkeypatch.setattr(TreeGrower, "grow", spy_grow)
    fit_with_holdout(
        rows, INPUTS, replace(EARLY_STOPPING_LEARNER, max_rounds=2, max_depth=2)
    )
    assert job_counts == [2, 2]


def test_boosting_round_runs_no_extra_spark_jobs(spark, rows):
    sc = spark.sparkContext

    def count_jobs(rounds):
        sc.setJobGroup(f"rounds-{rounds}", "One boosted model")
        fit_with_holdout(
            rows,
            INPUTS,
            replace(EARLY_STOPPING_LEARNER, max_rounds=rounds, max_depth=1),
        )
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(f"rounds-{rounds}"))

    assert count_jobs(5) - count_jobs(2) == 3


def test_concurrent_fits_do_not_block_each_other(spark, monkeypatch):
    original_grow = TreeGrower.grow
    last_round_started = threading.Event()

    def blocking_grow(grower, examples, seed):
        if seed == derive_seed(2, 2):
            last_round_started.set()
        assert seed != derive_seed(1, 0) or last_round_started.wait(60)
        return original_grow(grower, examples, seed)

    monkeypatch.setattr(TreeGrower, "grow", blocking_grow)
    df = create_training_df(spark, [(0.0, 0), (1.0, 1)] * 5, "x double")
    fit_specs = [Fit(seed, 1, lit(True), lit(False)) for seed in (1, 2)]
    learner = BoostedTrees(min_leaf_rows=1, row_share=1, max_rounds=3)
    (_, slow_model), (_, fast_model) = learner.fit_all(df, ["x"], fit_specs)
    assert slow_model == fast_model and len(slow_model.trees) == 3


def test_empty_partitions_and_lost_accumulator_updates_do_not_change_model(
    spark, monkeypatch
):
    df = create_training_df(spark, [(0.0, 0), (1.0, 1)] * 2, "x double")
    learner = BoostedTrees(min_leaf_rows=1, row_share=0.3, max_rounds=12)
    model = fit_with_holdout(df, ["x"], learner)
    original_totals = boosting._Scan.totals
    assert min(tree[0]["cover"] for tree in model.trees) == 0

    def totals_with_lost_update(scan):
        scan.reports.value.pop(scan.keys[0], None)
        return original_totals(scan)

    monkeypatch.setattr(boosting._Scan, "totals", totals_with_lost_update)
    monkeypatch.setattr(boosting, "learning_partitions", lambda *_: 6)
    refitted = fit_with_holdout(df, ["x"], learner)
    assert refitted.trees == [
        [pytest.approx(node) for node in tree] for tree in model.trees
    ]
    assert refitted.fit_losses == pytest.approx(model.fit_losses, rel=1e-12)


def test_scan_freezes_most_worker_objects_to_reduce_gc_overhead(spark, monkeypatch):
    original_scan = boosting._scan

    def scan_and_check_gc(*args):
        yield from original_scan(*args)
        if len(gc.get_objects()) > gc.get_freeze_count():
            raise AssertionError("Most objects would be searched after every task.")

    monkeypatch.setattr(boosting, "_scan", scan_and_check_gc)
    df = create_training_df(spark, [(0.0, 0), (1.0, 1)], "x double")
    assert len(fit_with_holdout(df, ["x"], BoostedTrees(max_rounds=1)).trees) == 1


def test_fold_models_use_fewer_partitions_than_single_model(spark, monkeypatch):
    original_grow = TreeGrower.grow
    partition_counts = []
    inputs = ["x", "y"]
    train_df = spark.range(20_000).selectExpr(
        "id AS record_id",
        "id % 200D AS x",
        "id % 199D AS y",
        "int(x < 50) AS default_12m",
    )

    def spy_grow(grower, examples, seed):
        partition_counts.append(examples.rdd.getNumPartitions())
        return original_grow(grower, examples, seed)

    monkeypatch.setattr(TreeGrower, "grow", spy_grow)
    learner = BoostedTrees(max_rounds=1, max_depth=1)
    fit_on_all(train_df, inputs, learner)
    cross_validate(
        train_df, inputs, learner, Validation(splitter=StratifiedFolds(), repeats=1)
    )
    assert partition_counts == [2, 1, 1, 1, 1, 1]


def test_tree_grown_on_bins_matches_mllib_estimator(spark, rows):
    binning = Binning.fit(rows, INPUTS, [], 16)
    binned_df = rows.withColumns(
        {"bins": binning.bins(rows), "w": expr("1D + pmod(record_id, 3)")}
    )
    estimator = RandomForestRegressor(
        weightCol="w",
        numTrees=1,
        bootstrap=False,
        maxDepth=3,
        featureSubsetStrategy="0.6",
        seed=7,
    )
    (tree,) = estimator.fit(
        binned_df.select(feature_vector("bins", binning), "label", "w")
    ).trees
    grower = TreeGrower(spark, binning, 3, 1, 0.6)
    grown_nodes = grower.grow(
        binned_df.selectExpr(*example_sql("label", "bins", "w")), 7
    )

    def drop_thresholds(nodes):
        return [node | {"split": node["split"]["featureIndex"]} for node in nodes]

    assert drop_thresholds(grown_nodes) == drop_thresholds(
        grower.records(tree._java_obj)
    )
    assert len(grown_nodes) > 7


def test_grower_java_estimator_survives_garbage_collection(spark, monkeypatch):
    original_to_java = RandomForestRegressor._to_java
    java_estimators = []

    def spy_to_java(estimator):
        java_estimators.append(original_to_java(estimator))
        return java_estimators[-1]

    monkeypatch.setattr(RandomForestRegressor, "_to_java", spy_to_java)
    grower = TreeGrower(spark, Binning(["x"], {"x": [0.0]}, {}), 3, 1, 1.0)
    gc.collect()
    assert java_estimators[0].getMaxDepth() == 3
    (root,) = grower.grow(
        spark.range(1).selectExpr(*example_sql("2D", "array(1)", "1D")), 1
    )
    assert root["prediction"] == 2


def test_split_threshold_is_midpoint_of_training_values(spark):
    df = create_training_df(
        spark, [(x * 1.0, int(x > 4)) for x in range(9)] * 10, "x double"
    )
    learner = BoostedTrees(min_leaf_rows=1, max_rounds=1, row_share=1)
    ((_, model),) = learner.fit_all(df, ["x"], [Fit(1, 1, df.x.isin(0, 8), lit(False))])
    assert model.trees[0][0]["threshold"] == 4.0


def test_concurrent_forests_share_tree_budget_without_changing_scores(
    spark, rows, monkeypatch
):
    original_fit = RandomForestClassifier._fit
    in_flight_counts = []
    fit_specs = [Fit(seed, 1, lit(True), lit(False)) for seed in (1, 2)]

    def spy_fit(estimator, examples):
        in_flight_counts.append(TREE_BUDGET.growing)
        return original_fit(estimator, examples)

    def fit_and_score(limit):
        learner = RandomForest(
            trees=4, max_depth=3, parts=2, trees_in_flight=limit, treatment=()
        )
        fold_models, holdout_model = run_concurrently(
            spark,
            lambda: [model for _, model in learner.fit_all(rows, INPUTS, fit_specs)],
            lambda: fit_with_holdout(rows, INPUTS, learner),
        )
        return [
            records(model.transform(rows)) for model in (*fold_models, holdout_model)
        ]

    unbounded_scores = fit_and_score(1000)
    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    assert fit_and_score(7) == unbounded_scores
    assert in_flight_counts == [4] * 6


def test_deep_forest_partition_count_is_limited_by_histogram_size(spark, monkeypatch):
    original_fit = RandomForestClassifier._fit
    partition_counts = []

    def spy_fit(estimator, examples):
        partition_counts.append(examples.rdd.getNumPartitions())
        return original_fit(estimator, examples)

    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    df = create_training_df(spark, [(0.0, 0), (1.0, 1)] * 12_000, "x double")
    for depth in (4, 15):
        fit_with_holdout(
            df, ["x"], RandomForest(trees=1, max_depth=depth, treatment=())
        )
    assert partition_counts == [3, 1]


def test_large_tables_limit_concurrent_fits_and_only_deep_forests_cache_node_ids(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df, large_df = (
        spark.range(10_000, numPartitions=count) for count in (1, 20 * cores)
    )
    assert [
        max_concurrent_fits(small_df, 5),
        max_concurrent_fits(large_df, 5),
        max_concurrent_fits(large_df, 1),
    ] == [5, 2, 1]
    forests = [
        RandomForest(max_depth=depth).estimators(small_df, 1)[0] for depth in (8, 15)
    ]
    assert [forest.getCacheNodeIds() for forest in forests] == [False, True]


def test_save_load_round_trip_preserves_scores(spark, rows, boosted, tmp_path):
    forest = fit_on_all(rows, INPUTS, RandomForest(trees=4, max_depth=4), label="label")
    for model, model_cls in ((boosted, BoostedModel), (forest, MLlibModel)):
        model_dir = str(tmp_path / model_cls.__name__)
        model.save(spark, model_dir)
        assert records(model_cls.load(spark, model_dir).transform(rows)) == records(
            model.transform(rows)
        )
