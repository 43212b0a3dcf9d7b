"""Approximate summaries of the movement history for dashboards.

Each is one aggregation pass with mergeable partial states (HyperLogLog++
registers, quantile summaries, counts), so the shuffle carries one small
state per group and partition, however many movements a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import location_id
from .views import tables_of


def approx_distinct_materials_per_location(spark: SparkSession, base, log2_buckets: int = 14) -> DataFrame:
    """Estimated number of distinct materials moved at each location, from one
    HyperLogLog sketch of 2**``log2_buckets`` buckets per location."""
    moves = tables_of(spark, base).mb51
    sketches = moves.groupBy(location_id("plant_id", "warehouse_id").alias("location_id")).agg(
        F.hll_sketch_agg("material_id", log2_buckets).alias("__sketch")
    )
    return sketches.select("location_id", F.hll_sketch_estimate("__sketch").alias("distinct_materials"))


def approx_movement_value_quantiles(spark: SparkSession, base, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of movement value per
    movement type (rank error at most n / ``accuracy``), with exact counts."""
    moves = tables_of(spark, base).raw("mb51").where(F.col("movement_value").isNotNull())
    q = F.percentile_approx("movement_value", [0.5, 0.9, 0.99], accuracy)
    return (
        moves.groupBy("movement_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "movement_type",
            "n",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def heavy_hitter_materials(spark: SparkSession, base, min_share: float = 0.01) -> DataFrame:
    """Materials with at least ``min_share`` of all movements that name a
    material, with their movement counts. Counts are combined map-side
    (one partial count per material and partition), so even a material
    holding a third of the rows costs one row per partition in the shuffle."""
    moves = tables_of(spark, base).mb51.where(F.col("material_id").isNotNull())
    counts = moves.groupBy("material_id").agg(F.count(F.lit(1)).alias("movements"))
    total = moves.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("movements") >= F.lit(min_share) * total).select(
        "material_id", "movements", (F.col("movements") / total).alias("share")
    )
