"""Test caching of training examples while fitting a boosted tree."""

import pytest

from riskfold.models.binning import Binning
from riskfold.models.growing import TreeGrower, example_sql


@pytest.fixture
def grower(spark):
    return TreeGrower(spark, Binning(["x"], {"x": [0.0, 1.0, 2.0]}, {}), 3, 1, 1.0)


@pytest.fixture
def examples(spark):
    """Return training examples in two populated partitions and one empty partition."""
    df = spark.range(3000, numPartitions=3).filter("id < 2000")
    return df.selectExpr(*example_sql("id % 4D", "array(int(id % 4 + 1))", "1D"))


def test_each_partition_is_cached_as_single_element(grower, examples):
    original_forest, counts = grower._forest, []

    class ForestSpy:
        def runBagged(self, points, *args):
            cached_rdd = points
            while not cached_rdd.getStorageLevel().useMemory():
                cached_rdd = cached_rdd.dependencies().head().rdd()
            counts.append((cached_rdd.count(), points.count()))
            return original_forest.runBagged(points, *args)

    grower._forest = ForestSpy()
    grower.grow(examples, 1)
    assert counts == [(3, 2000)]


def test_examples_spilled_to_disk_produce_same_tree(spark, grower, examples):
    in_memory_tree = grower.grow(examples, 1)
    grower._storage = spark._jvm.org.apache.spark.storage.StorageLevel.DISK_ONLY()
    assert grower.grow(examples, 1) == in_memory_tree and len(in_memory_tree) == 7
