"""Train a single MLlib regression tree on binned rows and convert it to the stored node format."""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Set
from typing import Any

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession

from riskfold.models.binning import Binning
from riskfold.models.trees import Node, Tree
from riskfold.schema import TREE_NODES_TYPE

# A tree node in MLlib's saved model format.
_Record = dict[str, Any]

_MLLIB_TREE_PACKAGE = "org.apache.spark.ml.tree"
_ENCODERS_CLASS = "org.apache.spark.sql.catalyst.encoders.AgnosticEncoders"
_SCALA_OBJECTS = (
    f"{_MLLIB_TREE_PACKAGE}.impl.RandomForest",
    f"{_MLLIB_TREE_PACKAGE}.DecisionTreeModelReadWrite$NodeData",
    "org.json4s.jackson.Serialization",
    "org.json4s.DefaultFormats",
    "scala.None",
)


def feature_vector(bins_col: str, binning: Binning) -> Column:
    """Convert an array of bins to an MLlib ``features`` vector with categorical metadata."""
    attributes = {"numeric": [], "nominal": []}
    for index, name in enumerate(binning.inputs):
        if name in binning.levels:
            num_values = max(binning.missing_bin(name) + 1, 2)
            attributes["nominal"].append({"idx": index, "num_vals": num_values})
        else:
            attributes["numeric"].append({"idx": index})
    attrs_by_type = {
        attr_type: attrs for attr_type, attrs in attributes.items() if attrs
    }
    metadata = {"ml_attr": {"attrs": attrs_by_type, "num_attrs": len(binning.inputs)}}
    return array_to_vector(bins_col).alias("features", metadata=metadata)


def example_sql(label: str, bins: str, weight: str, count: str = "1") -> list[str]:
    """Build the SQL expressions for :class:`TreeGrower` input from a label, bin array and weight.

    Each example represents ``count`` rows, each with the given weight.
    """
    point = (
        f"named_struct('label', {label}, 'binnedFeatures', {bins}, 'weight', {weight})"
    )
    return [
        f"{point} AS datum",
        f"array({count}) AS subsampleCounts",
        f"{weight} AS sampleWeight",
    ]


def make_leaf(value: float, cover: int) -> Node:
    """Create a leaf node in the stored format."""
    return dict.fromkeys(TREE_NODES_TYPE.elementType.names) | {
        "leaf_value": value,
        "cover": cover,
    }


class TreeGrower:
    """Thread-safe tree trainer for DataFrames with the columns from :func:`example_sql`.

    Boosting fits thousands of trees on the same bins, and an estimator would recount, resample and
    rebin the rows for each one. Instead, candidate splits are computed once and MLlib is passed
    pre-binned rows, as in its own boosting implementation. Nodes are fetched from the JVM in bulk,
    because PySpark's wrappers would make hundreds of Py4J calls per tree.
    """

    def __init__(
        self,
        spark: SparkSession,
        binning: Binning,
        max_depth: int,
        min_leaf_rows: int,
        feature_fraction: float,
    ):
        self._forest, self._node_data, self._json, self._json_formats, self._none = (
            _get_scala_object(spark, name) for name in _SCALA_OBJECTS
        )
        last_bins = [binning.missing_bin(name) for name in binning.inputs]
        max_bins = max(1, *last_bins) + 1
        self._feature_share = str(float(feature_fraction))
        bins_sql = ", ".join(f"least(id, {last_bin})" for last_bin in last_bins)
        all_bins_jdf = (
            spark.range(max_bins, numPartitions=1)
            .selectExpr(f"array({bins_sql}) AS bins", "0D AS label")
            .select(feature_vector("bins", binning), "label")
        )._jdf

        # Only forests support per-split feature subsampling, so use a single-tree forest.
        # Keep a reference to the wrapper, as its JVM object is released along with it.
        self._estimator = RandomForestRegressor(
            maxDepth=max_depth, minInstancesPerNode=min_leaf_rows, maxBins=max_bins
        )
        java_estimator = self._estimator._to_java()
        metadata_utils, dataset_utils, tree_metadata, algo = (
            _get_scala_object(spark, f"org.apache.spark.{name}")
            for name in (
                "ml.util.MetadataUtils",
                "ml.util.DatasetUtils",
                "ml.tree.impl.DecisionTreeMetadata",
                "mllib.tree.configuration.Algo",
            )
        )
        categories = metadata_utils.getCategoricalFeatures(
            all_bins_jdf.schema().apply("features")
        )
        self._strategy = java_estimator.getOldStrategy(
            categories, 0, algo.Regression(), java_estimator.getOldImpurity()
        )
        instances = dataset_utils.extractInstances(
            java_estimator, all_bins_jdf, self._none
        )
        self._metadata = tree_metadata.buildMetadata(
            instances, self._strategy, 1, self._feature_share
        )
        self._splits = spark._jsc.broadcast(
            self._forest.findSplits(instances, self._metadata, 0)
        )
        self._encoder = _example_encoder(spark)
        self._to_sequence = _array_to_sequence(spark)
        self._identity = getattr(
            _get_scala_object(spark, "scala.Predef"), "$conforms"
        )()
        self._any_class = _get_scala_object(spark, "scala.reflect.ClassTag").AnyRef()
        self._storage = (
            spark._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
        )

    def grow(self, examples_df: DataFrame, seed: int) -> list[_Record]:
        """Fit one tree and return its nodes, numbered from the root."""
        # Spark repeatedly estimates a partition's size while caching it, which costs about as much
        # as computing the tree's histograms. Cache each partition as one element to avoid this.
        glommed_rdd = getattr(examples_df._jdf, "as")(self._encoder).rdd().glom()
        cached_rdd = glommed_rdd.map(self._to_sequence, self._any_class).persist(
            self._storage
        )
        points_rdd = cached_rdd.flatMap(self._identity, self._any_class)
        args = (
            self._metadata,
            self._splits,
            self._strategy,
            1,
            self._feature_share,
            seed,
        )
        try:
            # Trailing args: no logging, merge equal leaves, no parent estimator, no size limit.
            trees = self._forest.runBagged(
                points_rdd, *args, self._none, True, self._none, 0
            )
        finally:
            cached_rdd.unpersist(False)
        return self.records(trees[0])

    def records(self, java_tree: Any) -> list[_Record]:
        """Return the nodes of a JVM tree in MLlib's saved model format."""
        nodes = self._node_data.build(java_tree.rootNode(), 0)._1()
        return json.loads(self._json.write(nodes, self._json_formats))


def build_stored_tree(
    records: list[_Record],
    binning: Binning,
    seen_categories: Mapping[str, Set[int]],
    occupied_bins: np.ndarray,
    max_leaves: int,
    learning_rate: float,
) -> Tree:
    """Build a tree best-first, up to ``max_leaves``, scaling leaf values by ``learning_rate``.

    Splits still refer to bins. Missing values always go right, as does any category not listed in
    a split's ``categories``, which is restricted to ``seen_categories``. Each threshold is the
    midpoint between two bins containing training rows, as flagged per feature in ``occupied_bins``.
    """
    tree: Tree = []
    split_heap: list[tuple[float, int, int]] = []

    def add_node(record_idx: int) -> int:
        record = records[record_idx]
        if record["leftChild"] >= 0:
            # The loss reduction is the weighted variance reduction times half the node's weight.
            gain = record["gain"] * record["impurityStats"][0] / 2
            heapq.heappush(split_heap, (-gain, len(tree), record_idx))
        tree.append(make_leaf(learning_rate * record["prediction"], record["rawCount"]))
        return len(tree) - 1

    add_node(0)
    while split_heap and len(tree) < 2 * max_leaves - 1:
        neg_gain, node_idx, record_idx = heapq.heappop(split_heap)
        record, node = records[record_idx], tree[node_idx]
        feature_idx = record["split"]["featureIndex"]
        name = binning.inputs[feature_idx]
        values = record["split"]["leftCategoriesOrThreshold"]
        left = record["leftChild"]
        right = record["rightChild"]
        if name not in binning.levels:
            num_empty_bins = int(
                occupied_bins[feature_idx, int(values[0]) + 1 :].argmax()
            )
            node["threshold"] = values[0] + num_empty_bins / 2
        elif binning.missing_bin(name) in values:
            node["categories"], left, right = (
                sorted(seen_categories[name] - set(values)),
                right,
                left,
            )
        else:
            node["categories"] = sorted(
                seen_categories[name].intersection(map(int, values))
            )
        node.update(feature=name, missing_left=False, gain=-neg_gain, leaf_value=None)
        node.update(left_child=add_node(left), right_child=add_node(right))
    return tree


def _get_scala_object(spark: SparkSession, name: str) -> Any:
    return getattr(getattr(spark._jvm, f"{name}$"), "MODULE$")


def _array_to_sequence(spark: SparkSession) -> Any:
    """Return a serializable JVM function equivalent to Scala's ``_.toSeq`` on object arrays."""
    types = spark._jvm.org.apache.spark.sql.types
    array_type = types.ArrayType(
        types.ObjectType(spark._jvm.java.lang.Object().getClass()), False
    )
    converters = _get_scala_object(
        spark, "org.apache.spark.sql.catalyst.CatalystTypeConverters"
    )
    to_catalyst = converters.createToCatalystConverter(array_type)
    return to_catalyst.andThen(converters.createToScalaConverter(array_type))


def _example_encoder(spark: SparkSession) -> Any:
    """Build an encoder that maps the :func:`example_sql` columns to MLlib's ``BaggedPoint``."""
    jvm = spark._jvm
    none = _get_scala_object(spark, "scala.None")
    empty_metadata = jvm.org.apache.spark.sql.types.Metadata.empty()
    product, array, integer, double = (
        _get_scala_object(spark, f"{_ENCODERS_CLASS}${name}Encoder")
        for name in ("Product", "Array", "PrimitiveInt", "PrimitiveDouble")
    )
    field = _get_scala_object(spark, f"{_ENCODERS_CLASS}$EncoderField")
    int_array = array.apply(integer, False)

    def make_encoder(class_name: str, **encoders: Any) -> Any:
        java_class = jvm.java.lang.Class.forName(
            f"{_MLLIB_TREE_PACKAGE}.impl.{class_name}"
        )
        class_tag = _get_scala_object(spark, "scala.reflect.ClassTag").apply(java_class)
        fields = [
            field.apply(*item, False, empty_metadata, none, none)
            for item in encoders.items()
        ]
        return product.apply(class_tag, jvm.PythonUtils.toSeq(fields), none)

    point = make_encoder(
        "TreePoint", label=double, binnedFeatures=int_array, weight=double
    )
    return make_encoder(
        "BaggedPoint", datum=point, subsampleCounts=int_array, sampleWeight=double
    )
