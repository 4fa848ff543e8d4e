"""Boosting with an L1 penalty, and the split by arrival. All flows are made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from flowsentry.plans import training
from flowsentry.sources.flows import read_flow_table


@pytest.fixture(scope="module")
def rows(spark):
    chance = random.Random(2)
    table = [[chance.gauss(0, 1) for _ in range(3)] for _ in range(400)]
    labelled = [(i, x, int(x[0] + x[1] * x[2] + chance.gauss(0, 0.5) > 0)) for i, x in enumerate(table)]
    return spark.createDataFrame(labelled, "id long, x array<double>, label int").withColumn("features", array_to_vector("x"))


def test_later_flows_shape_nothing(spark, data_root):
    flows = read_flow_table(spark, f"{data_root}/sf0.001")
    ids = [r["id"] for r in flows.select("id", "received_at").distinct().orderBy("received_at", "id").collect()]
    n = int(0.2 * len(ids) + 0.5)
    later = flows.withColumn("proto", F.when(F.col("id").isin(ids[-n:]), "new-proto").otherwise(F.col("proto")))
    later = later.withColumn("sbytes", F.when(F.col("id").isin(ids[-n:]), 1e12).otherwise(F.col("sbytes")))
    first, second = training.prepare_by_time(flows), training.prepare_by_time(later.unionByName(later.limit(50)))
    assert {r["id"] for r in first.test.select("id").collect()} == set(ids[-n:]) == {r["id"] for r in second.test.select("id").collect()}
    assert first.codes == second.codes and all(second.scaler[c] == pytest.approx(v) for c, v in first.scaler.items())
    assert {r["proto"] for r in second.test.select("proto").distinct().collect()} == {first.codes["proto"][None]}


def test_model_key_follows_every_row(spark, data_root, tmp_path):
    """The same change to two copies of a flow gives another key."""
    flows = read_flow_table(spark, f"{data_root}/sf0.001").limit(100)
    flows = flows.unionByName(flows.orderBy("id").limit(1))
    folder = str(tmp_path / "tables")
    flows.write.parquet(f"{folder}/flow_records.parquet")
    before = training._key(spark, folder)
    first = spark.read.parquet(f"{folder}/flow_records.parquet").agg(F.min("id")).first()[0]
    changed = spark.createDataFrame(spark.read.parquet(f"{folder}/flow_records.parquet").collect(), flows.schema)
    changed.withColumn("label", F.when(F.col("id") == first, 1 - F.col("label")).otherwise(F.col("label"))).write.mode("overwrite").parquet(f"{folder}/flow_records.parquet")
    assert training._key(spark, folder) != before
