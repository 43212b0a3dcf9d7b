"""Joins that split frequent keys return the same rows as plain joins."""

import pytest

from stockflow.operators import skew
from stockflow.operators.skew import split_join, spread


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_a_join(spark, how):
    left = spark.createDataFrame([(1 if i % 3 else None if i % 2 else i % 7, "p", i % 50) for i in range(600)], "k int, q string, v int")
    right = spark.createDataFrame([(1, "p", "x"), (1, "p", "y"), (3, "p", "z"), (None, "p", "n"), (99, "p", "w")], "k int, q string, w string")
    plain = left.join(right, ["k", "q"], how)
    split = split_join(left, right, ["k", "q"], how, rows_per_task=40)
    assert split.columns == plain.columns
    assert sorted(map(str, split.collect())) == sorted(map(str, plain.collect()))


def test_a_frequent_key_reaches_several_tasks(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    left = spark.range(4000).selectExpr("if(id % 3 = 0, 7, id) k", "id v")
    right = spark.range(4000).selectExpr("id k", "id * 2 w").hint("shuffle_hash")
    sizes = split_join(left, right, ["k"], "inner", rows_per_task=100).where("k = 7").rdd.mapPartitions(
        lambda rows: [sum(1 for _ in rows)]).collect()
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(sizes) == 1335 and max(sizes) < 600


def test_tasks_grow_with_the_stored_input(spark, tmp_path, monkeypatch):
    spark.range(50_000).write.parquet(f"{tmp_path}/ids")
    ids = spark.read.parquet(f"{tmp_path}/ids")
    monkeypatch.setattr(skew, "BYTES_PER_TASK", skew.input_bytes(ids) // 20)
    counted = spread(ids, ["id"]).groupBy("id").count()
    sizes = counted.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 50_000 and len(sizes) >= 20 and max(sizes) < 4_000
