"""Allocation of stock to reservation lines.

Lines take stock in coverage order (effective delivery date, reservation,
item). Each line first takes what is left of its own material's
unrestricted stock at the plant and warehouse. What it still needs is then
taken, in the same order across the whole similarity category, from the
category's pool: the stock of every material of the category left over
after that material's own lines are served. Both passes are running sums
over the distributed prefix scan, so a hot material or category is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import with_material_category
from ..operators.scan import prefix_aggregate
from .views import COVERAGE_ORDER, reservation_lines, tables_of

OWN = ["plant_id", "warehouse_id", "material_id"]
CATEGORY = ["plant_id", "warehouse_id", "material_category"]


def _clamp(available, need):
    """What a line gets: its need, capped by what is still available (never below 0)."""
    return F.least(need, F.greatest(F.lit(0.0), available))


def allocate(lines: DataFrame, mb52: DataFrame, picps: DataFrame) -> DataFrame:
    """Allocate stock to enriched reservation lines (see ``reservation_lines``)."""
    need = F.coalesce(F.col("corrected_remaining_quantity"), F.lit(0.0))
    lines = lines.withColumn("__need", need)
    lines = prefix_aggregate(lines, OWN, COVERAGE_ORDER, "__need", "__own_before", include_current=False)
    lines = lines.withColumn(
        "allocated_own",
        _clamp(F.col("total_stock") - F.coalesce(F.col("__own_before"), F.lit(0.0)), F.col("__need")),
    )

    # Stock each material has left after its own lines, pooled per category.
    demand = lines.groupBy(*OWN).agg(F.sum("__need").alias("__demand"))
    stock = mb52.groupBy(*OWN).agg(F.sum("unrestricted").alias("__stock"))
    spare = stock.join(demand, OWN, "left").select(
        *OWN, F.greatest(F.lit(0.0), F.coalesce("__stock", F.lit(0.0)) - F.coalesce("__demand", F.lit(0.0))).alias(
            "__spare"
        )
    )
    pool = with_material_category(spare, picps).groupBy(*CATEGORY).agg(F.sum("__spare").alias("__pool"))

    lines = lines.withColumn("__rest", F.col("__need") - F.col("allocated_own"))
    lines = prefix_aggregate(lines, CATEGORY, COVERAGE_ORDER, "__rest", "__rest_before", include_current=False)
    lines = lines.join(pool, CATEGORY, "left")
    lines = lines.withColumn(
        "allocated_similar",
        _clamp(
            F.coalesce(F.col("__pool"), F.lit(0.0)) - F.coalesce(F.col("__rest_before"), F.lit(0.0)), F.col("__rest")
        ),
    )
    return lines.select(
        "location_id",
        "reservation_id",
        "reservation_item_id",
        "material_id",
        "material_category",
        F.col("effective_delivery_date").alias("delivery_date"),
        F.col("corrected_remaining_quantity").alias("open_quantity"),
        "total_stock",
        "allocated_own",
        "allocated_similar",
        (F.col("__need") - F.col("allocated_own") - F.col("allocated_similar")).alias("unallocated"),
    )


def reservation_allocation(spark: SparkSession, base) -> DataFrame:
    """Stock allocated to each reservation line from its own material first,
    then from spare stock of similar materials, line by line in date order."""
    t = tables_of(spark, base)
    return allocate(reservation_lines(t), t.mb52, t.picps)
