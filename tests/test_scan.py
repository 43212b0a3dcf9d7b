"""The distributed prefix scan equals a plain window, whatever the key skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockflow.operators.scan import prefix_aggregate, rank_rows, top_k


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        r = rng.random()
        key = "HOT" if r < 0.4 else (None if r < 0.45 else f"K{rng.randint(0, 40)}")
        value = None if rng.random() < 0.1 else float(rng.randint(-5, 20))
        rows.append((i, key, rng.randint(0, 50), value))
    return spark.createDataFrame(rows, "id long, k string, o int, v double").repartition(5)


def _expected(df, func, include_current, keys=("k",)):
    hi = Window.currentRow if include_current else -1
    w = Window.orderBy(F.col("o").asc_nulls_first(), F.col("id").asc_nulls_first())
    if keys:
        w = w.partitionBy(*keys)
    w = w.rowsBetween(Window.unboundedPreceding, hi)
    agg = {"sum": F.sum("v"), "max": F.max("v"), "count": F.count(F.lit(1))}[func]
    out = df.withColumn("e", agg.over(w))
    return out.withColumn("e", F.coalesce("e", F.lit(0)).cast("long")) if func == "count" else out


@pytest.mark.parametrize("func", ["sum", "max", "count"])
@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("chunks", [1, 7, 23])
def test_prefix_matches_window(skewed, func, include_current, chunks):
    got = prefix_aggregate(skewed, ["k"], ["o", "id"], "v", "r", func=func, include_current=include_current, chunks=chunks)
    joined = got.join(_expected(skewed, func, include_current), "id")
    assert got.count() == skewed.count()
    assert joined.where(~F.col("r").eqNullSafe(F.col("e"))).count() == 0


def test_prefix_without_keys_is_global(skewed):
    got = prefix_aggregate(skewed, [], ["o", "id"], "v", "r", chunks=9)
    joined = got.join(_expected(skewed, "sum", True, keys=()), "id")
    assert joined.where(~F.col("r").eqNullSafe(F.col("e"))).count() == 0


def test_hot_key_spreads_over_chunks(skewed):
    ranged = skewed.repartitionByRange(8, "k", "o", "id").withColumn("c", F.spark_partition_id())
    assert ranged.where(F.col("k") == "HOT").select("c").distinct().count() > 1


def test_rank_and_top_k(spark):
    rows = [("A", f"m{i}", i % 4) for i in range(30)] + [("B", "x", 1)]
    df = spark.createDataFrame(rows, "g string, m string, n int")
    order = [F.col("n").desc(), F.col("m").asc()]
    ranked = {(r.g, r.m): r.rank for r in rank_rows(df, ["g"], order, chunks=4).collect()}
    py = sorted([r for r in rows if r[0] == "A"], key=lambda r: (-r[2], r[1]))
    assert [ranked[("A", r[1])] for r in py] == list(range(1, 31))
    top = top_k(df, ["g"], order, 3).collect()
    assert sorted((r.g, r.rank) for r in top) == [("A", 1), ("A", 2), ("A", 3), ("B", 1)]


def test_groups_and_subgroups_share_one_partitioning(spark):
    df = spark.createDataFrame([(i % 3, i % 12, i) for i in range(60)], "g int, s int, o int")
    got = prefix_aggregate(df, ["g"], ["o"], "o", "r", chunks=4, subgroups={"small": ["s"]})
    moved = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line and "o#" in line]
    assert len([line for line in moved if "small" not in line]) <= 3
    expected = {o: sum(x for x in range(o + 1) if x % 12 == o % 12) for o in range(60)}
    assert {r.o: r.small for r in got.collect()} == expected
