"""Training rows: which part they belong to, and how they are laid out. All flows are made up for these tests."""

from pyspark.sql import functions as F

from flowsentry.operators import prepare as PR
from flowsentry.plans import training


def test_condition_gives_the_parts_of_the_split(spark):
    for n in (1, 2, 7, 3000):
        flows = spark.range(n).select("id", (F.col("id") % 3 == 0).cast("int").alias("label"))
        parts = PR.split_flows(flows, 0.2, 42).where("part = 'test'").select("id")
        found = flows.where(PR.in_test_part(flows, 0.2, 42)).select("id")
        assert sorted(r[0] for r in found.collect()) == sorted(r[0] for r in parts.collect())


def test_few_flows_are_trained_in_one_partition(spark, data_root):
    prep = training.prepare(spark, f"{data_root}/sf0.001")
    assert prep.train.rdd.getNumPartitions() == 1
    assert not prep.flows.is_cached  # a hundred wide columns would fill the executors
    assert prep.flows.count() == spark.read.parquet(f"{data_root}/sf0.001/flow_records.parquet").select("id").distinct().count()
