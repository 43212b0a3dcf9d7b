"""Joins and aggregates that enrich stock facts: planning priority, exchange
rates, last real movement, plant valuation and similarity categories.

Inputs are normalised frames (see ``sources.tables.normalise``). The fixed
lookups (locations, zfi, movement_types) are broadcast after a row-count
check; tables keyed by material grow with the data and are left to
sort-merge joins, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import norm_code, unit_price
from .skew import input_bytes, split_join
from ..schema import EXCLUDED_MOVEMENT_TYPES, NO_MOVEMENT_DATE

# Largest lookup that is broadcast to every task: by Catalyst's size
# estimate of the relations it reads, else by counted rows.
BROADCAST_BYTE_LIMIT = 8 * 1024 * 1024
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(
    df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT, max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Mark ``df`` for broadcast when it is provably small.

    First Catalyst's size estimate of the relations ``df`` reads is checked
    (no job runs); when that is too large or unknown, at most
    ``max_rows + 1`` rows are counted. Beyond both limits the frame is
    returned as is, and the planner falls back to a shuffled join.
    """
    if input_bytes(df) <= max_bytes:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def priorities(zmrp: DataFrame) -> DataFrame:
    """The planning priority of each warehouse and material. Grouped by its key,
    so that Spark drops the join from queries that don't use the priority."""
    return zmrp.groupBy("warehouse_id", "material_id").agg(F.max("mrp_priority").alias("mrp_priority"))


def with_mrp_priority(df: DataFrame, zmrp: DataFrame) -> DataFrame:
    """Left join on warehouse and material, adding ``mrp_priority``."""
    return df.join(priorities(zmrp), ["warehouse_id", "material_id"], "left")


def location_rates(locations: DataFrame, zfi: DataFrame) -> DataFrame:
    """One exchange rate per location: the rate of the zfi row whose
    from_currency is the location's currency, whatever its to_currency.
    Locations without such a row are absent (inner join)."""
    loc = locations.select("plant_id", "warehouse_id", norm_code("currency").alias("currency")).distinct()
    rates = zfi.select(norm_code("from_currency").alias("currency"), "exchange_rate")
    return loc.join(bounded_broadcast(rates), "currency", "inner").select("plant_id", "warehouse_id", "exchange_rate")


def with_exchange_rate(df: DataFrame, locations: DataFrame, zfi: DataFrame) -> DataFrame:
    """Left join on plant and warehouse, adding ``exchange_rate``."""
    return df.join(bounded_broadcast(location_rates(locations, zfi)), ["plant_id", "warehouse_id"], "left")


def real_movements(mb51: DataFrame, excluded=EXCLUDED_MOVEMENT_TYPES) -> DataFrame:
    """Movements with a type other than the excluded ones; a null type is not real."""
    return mb51.where(F.col("movement_type").isNotNull() & ~F.col("movement_type").isin(*excluded))


def last_movement_dates(mb51: DataFrame) -> DataFrame:
    """Latest real ``entry_date`` and number of real movements per warehouse
    and material, any plant. Aggregated before any join (partial
    aggregation keeps a hot material cheap)."""
    return (
        real_movements(mb51)
        .groupBy("warehouse_id", "material_id")
        .agg(F.max("entry_date").alias("last_entry_date"), F.count(F.lit(1)).alias("real_movements"))
    )


def with_last_movement(df: DataFrame, mb51: DataFrame, fallback=NO_MOVEMENT_DATE) -> DataFrame:
    """Left join to the last real movement; ``fallback`` when there is none."""
    last = last_movement_dates(mb51).select("warehouse_id", "material_id", "last_entry_date")
    return df.join(last, ["warehouse_id", "material_id"], "left").withColumn(
        "last_movement", F.coalesce(F.col("last_entry_date"), F.lit(fallback))
    ).drop("last_entry_date")


def plant_prices(sp99: DataFrame) -> DataFrame:
    """Euro unit price per plant, material and month (identical sp99 rows once)."""
    return (
        sp99.select("plant_id", "material_id", "month_of_stock", "quantity", "total_euro_value")
        .distinct()
        .select(
            "plant_id",
            "material_id",
            "month_of_stock",
            unit_price("total_euro_value", "quantity").alias("plant_unit_price"),
        )
    )


def with_plant_valuation(df: DataFrame, sp99: DataFrame) -> DataFrame:
    """Left join to the plant's monthly euro unit price, adding ``plant_unit_price``."""
    return df.join(plant_prices(sp99), ["plant_id", "material_id", "month_of_stock"], "left")


def material_groups(picps: DataFrame) -> DataFrame:
    return picps.select("material_id", "pic_number").distinct()


def with_material_category(df: DataFrame, picps: DataFrame) -> DataFrame:
    """``material_category``: the material's similarity group, else the material itself."""
    return split_join(df, material_groups(picps), ["material_id"]).withColumn(
        "material_category", F.coalesce(F.col("pic_number"), F.col("material_id"))
    ).drop("pic_number")


def category_stock(mb52: DataFrame, picps: DataFrame, count_materials: bool = True) -> DataFrame:
    """Unrestricted stock per plant, warehouse and similarity category, the
    material's own stock included; with the number of contributing materials
    when ``count_materials``."""
    aggs = [F.sum("unrestricted").alias("total_unrestricted")]
    if count_materials:
        aggs.append(F.countDistinct("material_id").alias("materials"))
    return with_material_category(mb52, picps).groupBy("plant_id", "warehouse_id", "material_category").agg(*aggs)
