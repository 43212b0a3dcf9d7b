"""Equi-joins that stay balanced when one key holds a large share of the rows.

A shuffled join sends all rows of a key to one task. ``split_join`` counts the
rows per key first. A key with more rows than a task should take is spread over
several tasks, and the other side's rows of that key are copied to each of them.
All other keys are joined as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task may take before the key is split.
ROWS_PER_TASK = 500_000


#: Bytes of stored input for each task that ``spread`` makes.
BYTES_PER_TASK = 8 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the relations ``df`` reads (the sum over
    the leaves of its optimised plan); no job runs."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))


def spread(df: DataFrame, keys: Sequence[str], source: DataFrame | None = None) -> DataFrame:
    """Partition ``df`` by ``keys`` into tasks whose number grows with the stored
    size of ``source`` (``df`` itself by default).

    For groupings with about as many groups as rows: each group takes memory, and
    their shuffled rows are so small that Spark would merge too many into one task.
    Input of unknown size gets the usual number of partitions.
    """
    size = input_bytes(df if source is None else source)
    if size >= 2**60:
        return df.repartition(*keys)
    return df.repartition(int(size // BYTES_PER_TASK) + 1, *keys)


def _same_key(keys: Sequence[str]) -> Column:
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(k).eqNullSafe(F.col(f"__heavy_{k}"))
    return condition


def split_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """``left.join(right, on, how)`` for an inner, left, left_semi or left_anti
    join, where keys that are frequent in ``left`` are split over several tasks.

    The frequent keys come from ``keys_from``, a frame with the same rows per key
    that is cheaper to read than ``left``, if given. At most four keys per shuffle
    partition are split, so the table of them is small enough to broadcast; any
    other key has less than a task's fair share of the rows. ``right`` should hold
    few rows per key, as they are copied. Rows of a split key are dealt by their
    content, which a repeated task deals alike; equal rows stay together.
    """
    keys = list(on)
    most = 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = F.broadcast(
        (left if keys_from is None else keys_from).groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") > rows_per_task)
        .orderBy(F.desc("__rows"), *keys)
        .limit(most)
        .select(*[F.col(k).alias(f"__heavy_{k}") for k in keys],
                F.ceil(F.col("__rows") / rows_per_task).cast("int").alias("__parts"))
    )
    parts = F.coalesce("__parts", F.lit(1))
    dealt = left.join(heavy, _same_key(keys), "left").select(
        *left.columns, F.pmod(F.xxhash64(*left.columns), parts).cast("int").alias("__part"))
    copied = right.join(heavy, _same_key(keys), "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), parts - 1)).alias("__part"))
    return dealt.join(copied, [*keys, "__part"], how).drop("__part")
