"""The nine reporting views: stock on hand, valuation, reservation coverage,
movements, dimensions and missing master data.

Each view is a function of ``(spark, tables)`` where ``tables`` is a base
folder of Parquet tables or a :class:`~stockflow.sources.tables.Tables`.
``publish_views`` registers all nine under their fixed SQL names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import code_label, location_id, open_quantity
from ..operators.enrich import (
    bounded_broadcast,
    category_stock,
    with_exchange_rate,
    with_last_movement,
    with_material_category,
    with_mrp_priority,
    with_plant_valuation,
)
from ..operators.scan import prefix_aggregate
from ..schema import DEFAULT_WAREHOUSE, MATERIAL_FACT_TABLES, TABLES
from ..sources.tables import Tables


def tables_of(spark: SparkSession, base) -> Tables:
    return base if isinstance(base, Tables) else Tables(spark, base)


def stock_on_hand(spark: SparkSession, base) -> DataFrame:
    """Current stock per location and material, with its planning priority
    and the date of its last real movement (2018-01-01 when none)."""
    t = tables_of(spark, base)
    stock = with_mrp_priority(t.mb52, t.zmrp).distinct()
    return with_last_movement(stock, t.mb51).select(
        location_id("plant_id", "warehouse_id").alias("location_id"),
        "material_id",
        "unrestricted",
        "blocked",
        "in_transfer",
        "in_transit",
        "mrp_priority",
        "last_movement",
    )


def latest_positive_stock(mcba: DataFrame) -> DataFrame:
    """History rows of the table's latest month (text maximum over all rows)
    with positive stock; identical rows once. The month and quantity filters
    run before de-duplication, so only the latest month is shuffled; the
    month is a scalar subquery, which reaches the scan as a filter."""
    latest = mcba.agg(F.max("month_of_stock")).scalar()
    return mcba.where((F.col("month_of_stock") == latest) & (F.col("stock_quantity") > 0)).distinct()


def current_valuation_rows(t: Tables) -> DataFrame:
    """Latest-month positive stock rows with rate, plant price, priority and
    last movement; plant and warehouse kept for further grouping."""
    rows = latest_positive_stock(t.mcba)
    rows = with_mrp_priority(rows, t.zmrp)
    rows = with_plant_valuation(rows, t.sp99)
    rows = with_exchange_rate(rows, t.locations, t.zfi)
    rows = with_last_movement(rows, t.mb51)
    return rows.select(
        "*",
        location_id("plant_id", "warehouse_id").alias("location_id"),
        (F.col("stock_value") * F.col("exchange_rate")).alias("stock_value_euro"),
        (F.col("stock_quantity") * F.col("plant_unit_price")).alias("stock_sp_value_euro"),
    )


def current_stock_valuation(spark: SparkSession, base) -> DataFrame:
    """Positive stock in the latest history month, valued at the location's
    exchange rate and at the plant's monthly euro price."""
    return current_valuation_rows(tables_of(spark, base)).select(
        "location_id",
        "material_id",
        "stock_quantity",
        "stock_value_euro",
        "month_of_stock",
        "mrp_priority",
        "stock_sp_value_euro",
        "last_movement",
    )


def reservation_lines(t: Tables) -> DataFrame:
    """Reservation lines (identical lines once) with priority, own stock,
    similarity category, open quantity and effective delivery date."""
    lines = with_material_category(t.zmb25.distinct(), t.picps)
    lines = with_mrp_priority(lines, t.zmrp)
    own = t.mb52.select("plant_id", "warehouse_id", "material_id", F.col("unrestricted").alias("__own")).distinct()
    lines = lines.join(own, ["plant_id", "warehouse_id", "material_id"], "left")
    pool = category_stock(t.mb52, t.picps, count_materials=False).select(
        "plant_id", "warehouse_id", "material_category", F.col("total_unrestricted").alias("__pool")
    )
    lines = lines.join(pool, ["plant_id", "warehouse_id", "material_category"], "left")
    return lines.select(
        "*",
        location_id("plant_id", "warehouse_id").alias("location_id"),
        open_quantity("is_deleted", "is_final_issue", "remaining_quantity").alias("corrected_remaining_quantity"),
        F.coalesce("delivery_date", "required_date").alias("effective_delivery_date"),
        F.coalesce(F.col("__own"), F.lit(0.0)).alias("total_stock"),
        F.coalesce(F.col("__pool"), F.lit(0.0)).alias("total_similar_stock"),
    ).drop("__own", "__pool")


# Order in which reservation lines take stock: effective delivery date
# (nulls first), reservation and item, then the table's other columns, so that
# lines that repeat a reservation item always take stock in the same order.
_FIRST = ("effective_delivery_date", "reservation_id", "reservation_item_id")
COVERAGE_ORDER = (*_FIRST, *[c for c in TABLES["zmb25"].names if c not in _FIRST])


def with_leftovers(lines: DataFrame, place=("plant_id", "warehouse_id")) -> DataFrame:
    """Stock left after this line and all earlier lines of the same material
    (``leftover_stock``) and of the same similarity category
    (``leftover_similar_stock``) at the same ``place``. A material lies in one
    category, so both sums come from one partitioning."""
    order = [c for c in COVERAGE_ORDER if c in lines.columns]
    lines = prefix_aggregate(
        lines, [*place, "material_category"], order, "corrected_remaining_quantity", "__run_similar",
        subgroups={"__run_own": [*place, "material_id"]},
    )
    return lines.withColumn("leftover_stock", F.col("total_stock") - F.col("__run_own")).withColumn(
        "leftover_similar_stock", F.col("total_similar_stock") - F.col("__run_similar")
    ).drop("__run_own", "__run_similar")


COVERAGE_COLUMNS = (
    "location_id",
    "reservation_id",
    "reservation_item_id",
    "material_id",
    "material_category",
    "required_quantity",
    "remaining_quantity",
    "corrected_remaining_quantity",
    "purchase_requisition",
    "maintenance_order",
    "is_deleted",
    "is_final_issue",
    "creation_date",
    "delivery_date",
    "mrp_priority",
    "leftover_stock",
    "total_stock",
    "total_similar_stock",
    "leftover_similar_stock",
)


def coverage_frame(lines: DataFrame) -> DataFrame:
    """Reservation coverage of enriched lines (see ``reservation_lines``)."""
    return (
        with_leftovers(lines)
        .drop("delivery_date")
        .withColumnRenamed("effective_delivery_date", "delivery_date")
        .select(*COVERAGE_COLUMNS)
    )


def reservation_coverage(spark: SparkSession, base) -> DataFrame:
    """For each reservation line, the stock of the same material and of
    similar materials left after it and all earlier lines take their share;
    negative means a shortfall."""
    return coverage_frame(reservation_lines(tables_of(spark, base)))


def movement_rows_in_euro(t: Tables) -> DataFrame:
    """Movements with exchange rate, euro value and planning priority."""
    rows = with_exchange_rate(t.mb51, t.locations, t.zfi)
    rows = with_mrp_priority(rows, t.zmrp)
    return rows.select(
        "*",
        location_id("plant_id", "warehouse_id").alias("location_id"),
        (F.col("movement_value") * F.col("exchange_rate")).alias("movement_value_euro"),
    )


def movements_in_euro(spark: SparkSession, base) -> DataFrame:
    """Every stock movement with its euro value and planning priority."""
    return movement_rows_in_euro(tables_of(spark, base)).select(
        "location_id",
        "material_id",
        "quantity",
        "movement_type",
        "entry_date",
        "requisition_date",
        "movement_value_euro",
        "reservation_id",
        "mrp_priority",
    )


def material_dimension(spark: SparkSession, base) -> DataFrame:
    """Material master with ``id - description`` and ``group - description`` labels."""
    t = tables_of(spark, base)
    return t.zmm001.select(
        "material_id",
        code_label("material_id", "material_description").alias("material"),
        code_label("material_group", "material_group_description").alias("material_group"),
        "unit",
        "material_type",
    )


def history_in_euro(t: Tables, months: F.Column | None = None) -> DataFrame:
    """Monthly stock history (identical rows once) with rate, price and
    priority; ``months`` optionally restricts the history rows first."""
    rows = t.mcba if months is None else t.mcba.where(months)
    rows = rows.distinct()
    rows = with_mrp_priority(rows, t.zmrp)
    rows = with_exchange_rate(rows, t.locations, t.zfi)
    rows = with_plant_valuation(rows, t.sp99)
    return rows.select(
        "*",
        location_id("plant_id", "warehouse_id").alias("location_id"),
        (F.col("stock_value") * F.col("exchange_rate")).alias("stock_value_euro"),
        (F.col("issued_value") * F.col("exchange_rate")).alias("issued_value_euro"),
        (F.col("stock_quantity") * F.col("plant_unit_price")).alias("stock_sp_value_euro"),
    )


def stock_history_in_euro(spark: SparkSession, base) -> DataFrame:
    """Full monthly stock history with stock and issue values in euro and at plant price."""
    return history_in_euro(tables_of(spark, base)).select(
        "location_id",
        "material_id",
        "mrp_type",
        "mrp_priority",
        "month_of_stock",
        "stock_quantity",
        "stock_value_euro",
        "issued_quantity",
        "issued_value_euro",
        "stock_sp_value_euro",
    )


def planning_priority_by_location(spark: SparkSession, base) -> DataFrame:
    """Planning priority per location; each planned warehouse is matched to
    every plant that uses the code (the default store excluded)."""
    t = tables_of(spark, base)
    plants = t.locations.where(F.col("warehouse_id") != DEFAULT_WAREHOUSE).select(
        "warehouse_id", F.col("plant_id").alias("__plant")
    )
    rows = t.zmrp.join(bounded_broadcast(plants), "warehouse_id", "left")
    return rows.select(
        location_id("__plant", "warehouse_id").alias("location_id"),
        "material_id",
        "mrp_priority",
    )


def location_dimension(spark: SparkSession, base) -> DataFrame:
    """Locations with ``code - name`` labels for plants and warehouses."""
    t = tables_of(spark, base)
    return t.locations.select(
        location_id("plant_id", "warehouse_id").alias("location_id"),
        code_label("plant_id", "plant_name").alias("plant"),
        code_label("warehouse_id", "warehouse_name").alias("warehouse"),
        "country",
        "project",
    )


def used_materials(t: Tables, sources=MATERIAL_FACT_TABLES) -> DataFrame:
    """Distinct material IDs of the fact tables (a null ID kept as one row)."""
    parts = [getattr(t, name).select("material_id").distinct() for name in sources]
    return reduce(DataFrame.union, parts).distinct()


def missing_materials(spark: SparkSession, base) -> DataFrame:
    """Materials used in movements, stock, reservations, history or planning
    but absent from the master (a null ID gives one null row)."""
    t = tables_of(spark, base)
    master = t.zmm001.select("material_id").distinct()
    return used_materials(t).join(master, "material_id", "left_anti")


# SQL names of the views and the queries behind them.
VIEWS = {
    "mb52_view": stock_on_hand,
    "mcba_current_view": current_stock_valuation,
    "zmb25_view": reservation_coverage,
    "mb51_view": movements_in_euro,
    "zmm001_view": material_dimension,
    "mcba_view": stock_history_in_euro,
    "zmrp_view": planning_priority_by_location,
    "locations_view": location_dimension,
    "missing_materials": missing_materials,
}


def register_views(spark: SparkSession, base) -> list[str]:
    """Create or replace the nine views: under their names in this session, and as
    ``global_temp.<name>`` for every other session of the application."""
    t = tables_of(spark, base)
    for name, fn in VIEWS.items():
        view = fn(spark, t)
        view.createOrReplaceTempView(name)
        view.createOrReplaceGlobalTempView(name)
    return list(VIEWS)


def publish_views(spark: SparkSession, base) -> DataFrame:
    """Register the nine views and report the row count of each when queried by SQL."""
    names = register_views(spark, base)
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    return reduce(DataFrame.union, parts)
