"""Running totals, ranks and top-k that stay balanced when one key is hot.

A plain window ``sum(x) OVER (PARTITION BY k ORDER BY o ROWS UNBOUNDED
PRECEDING)`` sends every row of a key to one task. When one material holds a
third of all movements, that task holds a third of the data. The operators
here compute the same values exactly while bounding every task:

1. Range-partition the rows on ``(k, o)`` into ``chunks`` contiguous ranges.
   A hot key now spans several chunks; each chunk is one task.
2. Compute the window locally, per ``(k, chunk)``.
3. Only the first and last key of each chunk can continue into a
   neighbouring chunk, so at most ``2 * chunks`` keys need a carry-in from
   earlier chunks. Their per-chunk totals and carries form a table of at most
   ``2 * chunks`` rows, which is broadcast back and combined with the local
   values.

The result equals the single-task window up to floating-point association.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .enrich import bounded_broadcast

_CHUNK = "__chunk"
_LOCAL = "__local"
_TOTAL = "__total"
_CARRY = "__carry"


def _as_sort(c) -> Column:
    if isinstance(c, str):
        return F.col(c).asc_nulls_first()
    return c


def _null_safe_on(cols: Sequence[str], prefix: str):
    """Null-safe equality of ``cols`` with their ``prefix``-renamed copies."""
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(prefix + c))
        cond = e if cond is None else cond & e
    return cond


def _renamed(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) if c in cols else F.col(c) for c in df.columns])


def _chunks(df: DataFrame, chunks: int | None) -> int:
    return int(chunks or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_aggregate(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence,
    value: Column | str | None,
    out: str,
    func: str = "sum",
    include_current: bool = True,
    chunks: int | None = None,
    subgroups: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Add ``out``: ``func`` of ``value`` over the rows of the same
    ``partition_by`` group that come before this one in ``order_by`` order
    (and this row too when ``include_current``).

    ``func`` is ``sum`` (nulls skipped, null until the first non-null value),
    ``max`` (nulls skipped) or ``count`` (rows, ``value`` ignored). Rows tied
    on the whole order take an arbitrary order, as in a ``ROWS`` frame; pass a
    total order for a deterministic result. Partition keys may be null; nulls
    form one group.

    ``subgroups`` maps the names of further columns to the keys of smaller
    groups, each of which lies within one ``partition_by`` group. They get the
    same aggregate over the smaller group from the same partitioned rows.
    """
    keys = list(partition_by)
    order = [_as_sort(c) for c in order_by]
    n = _chunks(df, chunks)
    src = df
    if func == "count":
        src = src.withColumn("__v", F.lit(1).cast("long"))
    else:
        src = src.withColumn("__v", F.col(value) if isinstance(value, str) else value)

    # Checkpointed (reliably, in the shared checkpoint folder) so that every
    # branch below reads one fixed range partitioning: the chunk number of a
    # row must be the same in the local window, the boundary detection and
    # the carry table. The checkpoint also cuts the lineage, so a lost
    # executor costs a re-read, not a recomputation of the input.
    shared_dir(df.sparkSession)

    ranged = (
        src.repartitionByRange(n, *[_as_sort(k) for k in keys], *order)
        .withColumn(_CHUNK, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    agg = {"sum": F.sum, "max": F.max, "count": F.sum}[func]
    crossing, boundary = ranged, None
    if keys:
        # Keys that can cross a chunk boundary: the first and last key of each chunk.
        ends = ranged.groupBy(_CHUNK).agg(
            F.min(F.struct(*keys)).alias("__first"), F.max(F.struct(*keys)).alias("__last")
        )
        boundary = (
            ends.select(F.col("__first").alias("__k"))
            .union(ends.select(F.col("__last").alias("__k")))
            .distinct()
            .select(*[F.col(f"__k.{k}").alias("__b_" + k) for k in keys])
        )
        crossing = ranged.join(F.broadcast(boundary), _null_safe_on(keys, "__b_"), "left_semi")

    result = ranged
    for name, group in {out: keys, **(subgroups or {})}.items():
        # With the keys of the large group in front, rows partitioned for it serve the small ones as they are.
        within = [*keys, *[k for k in group if k not in keys]]
        result = _with_carry(result, crossing, within, order, agg, func, include_current, name, bounded=group is keys)
    return result.drop(_CHUNK, "__v")


def _with_carry(
    rows: DataFrame, crossing: DataFrame, keys: list[str], order: list[Column], agg, func: str, include_current: bool,
    out: str, bounded: bool,
) -> DataFrame:
    """Add ``out``: the aggregate within the chunk, combined with that of the
    group's earlier chunks. The table of carries is broadcast if ``bounded``, or
    if it turns out to be small."""
    hi = Window.currentRow if include_current else -1
    w_local = Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, hi)
    local = rows.withColumn(_LOCAL, agg("__v").over(w_local))

    totals = crossing.groupBy(*keys, _CHUNK).agg(agg("__v").alias(_TOTAL))
    w_carry = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.withColumn(_CARRY, agg(_TOTAL).over(w_carry)).where(F.col(_CARRY).isNotNull()).drop(_TOTAL)

    carries = _renamed(carries, keys + [_CHUNK], "__c_")
    joined = local.join(F.broadcast(carries) if bounded else bounded_broadcast(carries), _null_safe_on(keys + [_CHUNK], "__c_"), "left")
    joined = joined.drop(*["__c_" + c for c in keys + [_CHUNK]])
    loc, car = F.col(_LOCAL), F.col(_CARRY)
    if func == "max":
        combined = F.greatest(loc, car)
    elif func == "count":
        combined = F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0))
    else:
        combined = F.when(loc.isNull(), car).when(car.isNull(), loc).otherwise(loc + car)
    return joined.withColumn(out, combined).drop(_LOCAL, _CARRY)


def rank_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence, out: str = "rank", chunks=None) -> DataFrame:
    """Dense 1, 2, 3 row numbers (bigint) per group in ``order_by`` order, as
    ``row_number``, computed without gathering a group into one task."""
    return prefix_aggregate(df, partition_by, order_by, None, out, func="count", chunks=chunks)


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence, k: int, out: str = "rank"):
    """The first ``k`` rows of each group in ``order_by`` order, with their rank.
    Spark keeps ``k`` rows per group and task before the shuffle, so a hot group
    stays small."""
    order = Window.partitionBy(*partition_by).orderBy(*[_as_sort(c) for c in order_by])
    return df.withColumn(out, F.row_number().over(order)).where(F.col(out) <= k)
