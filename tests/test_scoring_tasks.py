"""Each scoring task deserializes the whole model, so task count should scale with row count."""

from dataclasses import dataclass, field

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from riskfold.operators.splits import StratifiedFolds
from riskfold.plans.validation import Validation, cross_validate, score_holdout


@dataclass
class EchoLearner:
    """Stub learner and model that returns ``x`` as the score and records partition counts."""

    tasks: list[int] = field(default_factory=list)

    def fit_all(self, df, inputs, fit_specs, num_classes=2):
        return ((fit_spec, self) for fit_spec in fit_specs)

    def transform(self, df):
        self.tasks.append(df.rdd.getNumPartitions())
        return df.withColumn("probabilities", expr("array(1 - x, x)"))


def create_partitioned_df(spark, num_rows):
    df = spark.range(num_rows, numPartitions=20)
    return df.selectExpr("id AS record_id", "id % 8 / 8 AS x", "int(id % 2) AS label")


@pytest.mark.parametrize(("count", "tasks"), [(500, 1), (70_000, 2)])
def test_fold_models_score_every_record_in_few_tasks(spark, count, tasks):
    learner = EchoLearner()
    config = Validation(splitter=StratifiedFolds(2), repeats=1)
    train_df = create_partitioned_df(spark, 100)
    test_df = create_partitioned_df(spark, count)
    cv_result = cross_validate(
        train_df, ["x"], learner, config, test=test_df, label="label"
    )
    correct_df = cv_result.predictions().filter(
        "score = record_id % 8 / 8 AND models = 1 + test_flg"
    )
    assert correct_df.count() == 100 + count
    assert learner.tasks == [tasks] * 2


@pytest.mark.parametrize(("count", "tasks"), [(500, 1), (70_000, 2)])
def test_holdout_is_evenly_partitioned_across_few_tasks(spark, count, tasks):
    learner = EchoLearner()
    df = create_partitioned_df(spark, 5 * count).withColumn(
        "is_holdout", col("record_id") < count
    )
    scores_df = score_holdout(df, learner).withColumn("task", spark_partition_id())
    correct_counts_df = scores_df.groupBy("task").agg(
        expr("count_if(score = record_id % 8 / 8)")
    )
    partition_sizes = [size for _, size in correct_counts_df.collect()]
    assert sum(partition_sizes) == count and learner.tasks == [tasks]
    assert partition_sizes == pytest.approx([count / tasks] * tasks, rel=0.05)
