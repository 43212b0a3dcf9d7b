"""Analytical reports over stock, movements, history and reservations.

Each report is a function of ``(spark, base)`` returning a DataFrame. They
build on the reporting views (``views``) and on the operators in
``stockflow.operators``. Aggregations are partial (map-side) before their
shuffle; ordered computations over possibly huge groups (running balances,
ranks, medians, cumulative shares) use the range-partitioned prefix scan so
that no group is gathered into one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import add_months_text, location_id, month_of, norm_code, open_quantity
from ..operators.enrich import (
    bounded_broadcast,
    category_stock,
    last_movement_dates,
    location_rates,
    with_material_category,
)
from ..operators.scan import prefix_aggregate, top_k
from ..session import shared_dir
from ..sources.tables import Tables
from .views import (
    coverage_frame,
    current_valuation_rows,
    history_in_euro,
    movement_rows_in_euro,
    reservation_lines,
    stock_on_hand,
    tables_of,
    with_leftovers,
)

AS_OF = date(2021, 12, 31)


# --- movements ---------------------------------------------------------------


def last_real_movement(spark: SparkSession, base) -> DataFrame:
    """Latest real movement date and count per warehouse and material."""
    return last_movement_dates(tables_of(spark, base).mb51)


def monthly_movement_summary(spark: SparkSession, base) -> DataFrame:
    """Movement counts, quantities and euro values per location, month and type."""
    rows = movement_rows_in_euro(tables_of(spark, base))
    return (
        rows.groupBy("location_id", month_of("entry_date").alias("month"), "movement_type")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.sum("quantity").alias("quantity"),
            F.sum("movement_value_euro").alias("value_euro"),
        )
    )


def movement_type_mix_by_project(spark: SparkSession, base) -> DataFrame:
    """Movements and their absolute euro value per project, month and movement
    group, with the group's share of the project's month."""
    t = tables_of(spark, base)
    projects = t.locations.select("plant_id", "warehouse_id", "project").distinct()
    groups = t.movement_types.select(norm_code("movement_type").alias("__type"), "movement_type_group").distinct()
    rows = movement_rows_in_euro(t).join(bounded_broadcast(projects), ["plant_id", "warehouse_id"], "left")
    rows = rows.join(bounded_broadcast(groups), norm_code("movement_type") == F.col("__type"), "left")
    mix = rows.groupBy("project", month_of("entry_date").alias("month"), "movement_type_group").agg(
        F.count(F.lit(1)).alias("movements"), F.sum(F.abs("movement_value_euro")).alias("value_euro")
    )
    whole = Window.partitionBy("project", "month")  # a row for each movement group
    return mix.withColumns({
        "movement_share": F.col("movements") / F.sum("movements").over(whole),
        "value_share": F.try_divide(F.col("value_euro"), F.sum("value_euro").over(whole)),
    })


def consumption_types(t: Tables) -> DataFrame:
    """Movement types flagged as issues to reservations."""
    types = t.movement_types.where(F.col("is_used_in_reservations") == F.lit(True)).select(
        F.rtrim("movement_type").alias("movement_type")
    )
    return bounded_broadcast(types.distinct())


def consumption_movements(t: Tables) -> DataFrame:
    """Movements whose type issues stock to reservations."""
    mb51 = t.mb51.withColumn("movement_type", F.rtrim("movement_type"))
    return mb51.join(consumption_types(t), "movement_type", "left_semi")


def material_consumption_frame(t: Tables) -> DataFrame:
    moves = consumption_movements(t).where(F.col("entry_date").isNotNull())
    moves = moves.join(bounded_broadcast(location_rates(t.locations, t.zfi)), ["plant_id", "warehouse_id"], "left")
    return moves.groupBy("material_id", month_of("entry_date").alias("month")).agg(
        F.count(F.lit(1)).alias("movements"),
        (-F.sum("quantity")).alias("consumed_quantity"),
        (-F.sum(F.col("movement_value") * F.col("exchange_rate"))).alias("consumed_value_euro"),
    )


def material_consumption_monthly(spark: SparkSession, base) -> DataFrame:
    """Monthly consumption per material from issues to reservations, net of
    reversals, in quantity and euro."""
    return material_consumption_frame(tables_of(spark, base))


def running_stock_balance(spark: SparkSession, base) -> DataFrame:
    """Cumulative moved quantity per location and material, movement by
    movement in entry-date order."""
    mb51 = tables_of(spark, base).mb51.select(
        "movement_id", "plant_id", "warehouse_id", "material_id", "entry_date", "quantity"
    )
    return prefix_aggregate(
        mb51, ["plant_id", "warehouse_id", "material_id"], ["entry_date", "movement_id"], "quantity", "running_quantity"
    )


def duplicate_movements(spark: SparkSession, base) -> DataFrame:
    """Movements loaded more than once: equal, as stored, in every column but movement_id."""
    mb51 = tables_of(spark, base).raw("mb51")
    content = [c for c in mb51.columns if c != "movement_id"]
    return (
        mb51.groupBy(*content)
        .agg(F.min("movement_id").alias("first_movement_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_movement_id", "copies", "material_id", "entry_date", "quantity", "movement_value")
    )


def late_arriving_movements(spark: SparkSession, base, threshold_days: int = 7) -> DataFrame:
    """Movements loaded after others with later entry dates: the high-water
    entry date of all earlier-loaded movements minus this one's, in days."""
    mb51 = tables_of(spark, base).raw("mb51").select("movement_id", "entry_date")
    marked = prefix_aggregate(mb51, [], ["movement_id"], "entry_date", "high_water", func="max", include_current=False)
    return (
        marked.where(F.col("entry_date").isNotNull())
        .withColumn("days_late", F.datediff("high_water", "entry_date"))
        .where(F.col("days_late") > threshold_days)
        .select("movement_id", "entry_date", "high_water", "days_late")
    )


def top_moving_materials(spark: SparkSession, base, k: int = 10) -> DataFrame:
    """The ``k`` most frequently moved materials at each location."""
    mb51 = tables_of(spark, base).mb51
    counts = mb51.groupBy(location_id("plant_id", "warehouse_id").alias("location_id"), "material_id").agg(
        F.count(F.lit(1)).alias("movements")
    )
    ranked = top_k(counts, ["location_id"], [F.col("movements").desc(), F.col("material_id").asc_nulls_first()], k)
    return ranked.select("location_id", "rank", "material_id", "movements")


def unit_price_outliers(spark: SparkSession, base, factor: float = 3.0) -> DataFrame:
    """Movements whose unit value is more than ``factor`` times above or below
    the material's lower median unit value."""
    mb51 = tables_of(spark, base).mb51
    priced = mb51.where(
        F.col("movement_value").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") != 0)
    ).select("movement_id", "material_id", (F.col("movement_value") / F.col("quantity")).alias("unit_value"))
    medians = lower_medians(priced, "material_id", "unit_value")
    return (
        priced.join(medians, "material_id", "inner")
        .where(
            (F.col("median_unit_value") > 0)
            & (
                (F.col("unit_value") > factor * F.col("median_unit_value"))
                | (F.col("unit_value") < F.col("median_unit_value") / factor)
            )
        )
        .select("movement_id", "material_id", "unit_value", "median_unit_value")
    )


def nearest_rank_values(values: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group, the value at position ceil(q * n) of the ascending values,
    for each named quantile. Exact and distributed: values are first counted
    per (group, value), then ranked by a prefix scan over those counts, so no
    group is gathered into one task."""
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    cum = prefix_aggregate(counts, [group], [value], "__n", "__cum")
    totals = counts.groupBy(group).agg(F.sum("__n").alias("__total"))
    cum = cum.join(totals, group)
    out = totals.select(group)
    for name, q in quantiles.items():
        # Exact decimal product: ceil(0.9 * 70) must be 63, not 64.
        target = F.ceil(F.col("__total").cast("decimal(20,0)") * F.lit(str(q)).cast("decimal(6,5)"))
        pick = (
            cum.where((F.col("__cum") >= target) & (F.col("__cum") - F.col("__n") < target))
            .select(group, F.col(value).alias(name))
        )
        out = out.join(pick, group, "left")
    return out


def lower_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    return nearest_rank_values(values, group, value, {"median_unit_value": 0.5})


# --- stock -------------------------------------------------------------------


def similar_material_stock(spark: SparkSession, base) -> DataFrame:
    """Unrestricted stock per plant, warehouse and similarity group."""
    t = tables_of(spark, base)
    return category_stock(t.mb52, t.picps)


def slow_moving_stock(spark: SparkSession, base, as_of: date = AS_OF, idle_days: int = 180) -> DataFrame:
    """Stock on hand whose last real movement is older than ``idle_days`` before ``as_of``."""
    rows = stock_on_hand(spark, base)
    cutoff = F.date_sub(F.lit(as_of), idle_days)
    return rows.where((F.col("unrestricted") > 0) & (F.col("last_movement") < cutoff)).select(
        "location_id",
        "material_id",
        "unrestricted",
        "mrp_priority",
        "last_movement",
        F.datediff(F.lit(as_of), F.col("last_movement")).alias("days_idle"),
    )


def stock_ageing_buckets(spark: SparkSession, base, as_of: date = AS_OF) -> DataFrame:
    """Positive stock on hand per location and time since its last real movement."""
    rows = stock_on_hand(spark, base).where(F.col("unrestricted") > 0)
    days = F.datediff(F.lit(as_of), F.col("last_movement"))
    bucket = (
        F.when(days <= 90, "0-90").when(days <= 180, "91-180").when(days <= 365, "181-365").otherwise(">365")
    )
    return rows.groupBy("location_id", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("stock_rows"), F.sum("unrestricted").alias("unrestricted")
    )


def material_group_stock_summary(spark: SparkSession, base) -> DataFrame:
    """Current stock per material group of the master (null for unknown materials)."""
    t = tables_of(spark, base)
    groups = t.zmm001.select("material_id", "material_group").distinct()
    rows = t.mb52.join(groups, "material_id", "left")
    return rows.groupBy("material_group").agg(
        F.countDistinct("material_id").alias("materials"),
        F.count(F.lit(1)).alias("stock_rows"),
        F.sum("unrestricted").alias("unrestricted"),
        F.sum("blocked").alias("blocked"),
        F.sum("in_transit").alias("in_transit"),
    )


def planning_vs_stock(spark: SparkSession, base) -> DataFrame:
    """Each planning row's proposed quantity against the stock held in that
    warehouse across plants."""
    t = tables_of(spark, base)
    held = t.mb52.groupBy("warehouse_id", "material_id").agg(F.sum("unrestricted").alias("__held"))
    rows = t.zmrp.join(held, ["warehouse_id", "material_id"], "left")
    total = F.coalesce(F.col("__held"), F.lit(0.0))
    return rows.select(
        "warehouse_id",
        "material_id",
        "mrp_priority",
        "proposed_quantity",
        total.alias("unrestricted_total"),
        F.when(F.col("proposed_quantity").isNull(), F.lit(None).cast("boolean"))
        .otherwise(total >= F.col("proposed_quantity"))
        .alias("covered"),
    )


def negative_stock(spark: SparkSession, base) -> DataFrame:
    """Stock positions and history months with negative stock quantity."""
    t = tables_of(spark, base)
    stock = t.mb52.where(F.col("unrestricted") < 0).select(
        F.lit("mb52").alias("source"),
        "plant_id",
        "warehouse_id",
        "material_id",
        F.lit(None).cast("string").alias("month_of_stock"),
        F.col("unrestricted").alias("quantity"),
    )
    history = t.mcba.where(F.col("stock_quantity") < 0).distinct().select(
        F.lit("mcba").alias("source"),
        "plant_id",
        "warehouse_id",
        "material_id",
        "month_of_stock",
        F.col("stock_quantity").alias("quantity"),
    )
    return stock.unionByName(history)


def days_of_cover(spark: SparkSession, base, window_days: int = 91) -> DataFrame:
    """Days current stock lasts at the consumption rate of the last ``window_days``
    days before the latest movement date."""
    t = tables_of(spark, base)
    as_of = t.mb51.agg(F.max("entry_date")).scalar()
    recent = consumption_movements(t).where(
        (F.col("entry_date") > F.date_sub(as_of, window_days)) & (F.col("entry_date") <= as_of)
    )
    used = recent.groupBy("plant_id", "warehouse_id", "material_id").agg((-F.sum("quantity")).alias("__used"))
    stock = t.mb52.where(F.col("unrestricted") > 0)
    rows = stock.join(used, ["plant_id", "warehouse_id", "material_id"], "left")
    consumed = F.coalesce(F.col("__used"), F.lit(0.0))
    return rows.select(
        "plant_id",
        "warehouse_id",
        "material_id",
        "unrestricted",
        consumed.alias("consumed_91d"),
        F.when(consumed > 0, F.col("unrestricted") * window_days / consumed).alias("days_of_cover"),
    )


# --- history and valuation ----------------------------------------------------


def stock_value_by_location_month(spark: SparkSession, base) -> DataFrame:
    """Monthly stock quantity and euro value per location over the whole history."""
    rows = history_in_euro(tables_of(spark, base))
    return rows.groupBy("location_id", "month_of_stock").agg(
        F.countDistinct("material_id").alias("materials"),
        F.sum("stock_quantity").alias("stock_quantity"),
        F.sum("stock_value_euro").alias("stock_value_euro"),
        F.sum("stock_sp_value_euro").alias("stock_sp_value_euro"),
    )


def valuation_gap_by_location_month(spark: SparkSession, base) -> DataFrame:
    """Stock valued at the exchange rate minus stock valued at plant price,
    per location and month."""
    rows = history_in_euro(tables_of(spark, base)).where(
        F.col("stock_value_euro").isNotNull() & F.col("stock_sp_value_euro").isNotNull()
    )
    agg = rows.groupBy("location_id", "month_of_stock").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("stock_value_euro").alias("stock_value_euro"),
        F.sum("stock_sp_value_euro").alias("stock_sp_value_euro"),
    )
    gap = F.col("stock_value_euro") - F.col("stock_sp_value_euro")
    return agg.select(
        "*", gap.alias("gap_euro"), F.try_divide(gap, F.col("stock_sp_value_euro")).alias("gap_ratio")
    )


def month_over_month_stock_change(spark: SparkSession, base) -> DataFrame:
    """Change in stock quantity from the previous calendar month, per history row."""
    t = tables_of(spark, base)
    rows = t.mcba.distinct().select("plant_id", "warehouse_id", "material_id", "month_of_stock", "stock_quantity")
    previous = rows.select(
        "plant_id",
        "warehouse_id",
        "material_id",
        add_months_text("month_of_stock", 1).alias("month_of_stock"),
        F.col("stock_quantity").alias("previous_quantity"),
    )
    joined = rows.join(previous, ["plant_id", "warehouse_id", "material_id", "month_of_stock"], "left")
    return joined.select(
        "plant_id",
        "warehouse_id",
        "material_id",
        "month_of_stock",
        "stock_quantity",
        "previous_quantity",
        (F.col("stock_quantity") - F.col("previous_quantity")).alias("change"),
    )


def mcba_movement_reconciliation(spark: SparkSession, base) -> DataFrame:
    """Monthly received and issued quantities of the history against the
    movements recorded for the same location, material and month."""
    t = tables_of(spark, base)
    keys = ["plant_id", "warehouse_id", "material_id", "month_of_stock"]
    history = t.mcba.distinct().groupBy(*keys).agg(
        F.sum("received_quantity").alias("history_received"), F.sum("issued_quantity").alias("history_issued")
    )
    q = F.col("quantity")
    moved = (
        t.mb51.where(F.col("entry_date").isNotNull())
        .withColumn("month_of_stock", month_of("entry_date"))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(q > 0, q).otherwise(F.lit(0.0))).alias("moved_in"),
            F.sum(F.when(q < 0, -q).otherwise(F.lit(0.0))).alias("moved_out"),
        )
    )
    return history.join(moved, keys, "full_outer").select(
        *keys, "history_received", "history_issued", "moved_in", "moved_out"
    )


def stock_turnover_by_plant(spark: SparkSession, base, months: int = 12) -> DataFrame:
    """Value issued over average stock value, both in euro, over the last
    ``months`` months of the history, per plant."""
    t = tables_of(spark, base)
    latest = t.mcba.agg(F.max("month_of_stock")).scalar()
    in_window = (F.col("month_of_stock") >= add_months_text(latest, -(months - 1))) & (
        F.col("month_of_stock") <= latest
    )
    window = history_in_euro(t, in_window)
    agg = window.groupBy("plant_id").agg(
        F.sum("issued_value_euro").alias("issued_value_euro"),
        (F.sum("stock_value_euro") / months).alias("average_stock_value_euro"),
    )
    return agg.select(
        "plant_id",
        "issued_value_euro",
        "average_stock_value_euro",
        F.when(F.col("average_stock_value_euro") != 0, F.col("issued_value_euro") / F.col("average_stock_value_euro"))
        .alias("turnover"),
    )


def stock_value_rollup(spark: SparkSession, base) -> DataFrame:
    """Current positive stock value in euro by plant, country, continent and in total."""
    t = tables_of(spark, base)
    rows = current_valuation_rows(t)
    places = t.locations.select(
        "plant_id", "warehouse_id", "continent", "country", F.col("plant_id").alias("__plant")
    ).distinct()
    rows = rows.join(bounded_broadcast(places), ["plant_id", "warehouse_id"], "left")
    rows = rows.drop("plant_id").withColumnRenamed("__plant", "plant_id")
    level = F.grouping_id("continent", "country", "plant_id")
    agg = rows.rollup("continent", "country", "plant_id").agg(
        level.alias("__level"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("stock_value_euro").alias("stock_value_euro"),
        F.sum("stock_sp_value_euro").alias("stock_sp_value_euro"),
    )
    name = (
        F.when(F.col("__level") == 0, "plant")
        .when(F.col("__level") == 1, "country")
        .when(F.col("__level") == 3, "continent")
        .otherwise("total")
    )
    return agg.select(
        name.alias("level"), "continent", "country", "plant_id", "rows", "stock_value_euro", "stock_sp_value_euro"
    )


def mono_category_stock(spark: SparkSession, base) -> DataFrame:
    """Current positive stock value per mono category (categories as stored).
    Stock of materials without a category is the null category."""
    t = tables_of(spark, base)
    rows = current_valuation_rows(t)
    cats = t.monos_categories.select("material_id", "monos_category").distinct()
    return (
        rows.join(cats, "material_id", "left")
        .groupBy("monos_category")
        .agg(
            F.countDistinct("material_id").alias("materials"),
            F.sum("stock_value_euro").alias("stock_value_euro"),
            F.sum("stock_sp_value_euro").alias("stock_sp_value_euro"),
        )
    )


def location_exchange_rates(spark: SparkSession, base) -> DataFrame:
    """The exchange rate to euro of each location, and whether it has one."""
    t = tables_of(spark, base)
    rates = t.zfi.select(F.upper(F.rtrim("from_currency")).alias("currency"), "exchange_rate")
    loc = t.locations.select("plant_id", "warehouse_id", F.upper(F.rtrim("currency")).alias("currency"))
    rows = loc.join(bounded_broadcast(rates), "currency", "left")
    return rows.select(
        "plant_id", "warehouse_id", "currency", "exchange_rate", F.col("exchange_rate").isNotNull().alias("has_rate")
    )


def currency_rate_to_euro(spark: SparkSession, base, target: str = "EUR") -> DataFrame:
    """Each currency's rate to euro, following quoted rates through
    intermediate currencies. The quote table is a fixed lookup; the walk
    takes at most one join per currency and stops when no path extends."""
    t = tables_of(spark, base)
    quotes = t.zfi.select(
        F.upper(F.rtrim("from_currency")).alias("q_from"),
        F.upper(F.rtrim("to_currency")).alias("q_to"),
        F.col("exchange_rate").alias("q_rate"),
    ).cache()
    limit = quotes.count()
    quotes = bounded_broadcast(quotes)
    # A path: start currency, current currency, product of rates, hops, visited set.
    paths = quotes.select(
        F.col("q_from").alias("start"),
        F.col("q_to").alias("at"),
        F.col("q_rate").alias("rate"),
        F.lit(1).alias("hops"),
        F.array(F.col("q_from")).alias("seen"),
    )
    done = paths.where(F.lit(False))
    for _ in range(limit + 1):
        arrived = paths.where(F.col("at") == target)
        done = done.unionByName(arrived)
        moving = paths.where(
            F.col("at").isNotNull() & (F.col("at") != target) & ~F.array_contains(F.col("seen"), F.col("at"))
        )
        paths = moving.join(quotes, F.col("at") == F.col("q_from"), "inner").select(
            "start",
            F.col("q_to").alias("at"),
            (F.col("rate") * F.col("q_rate")).alias("rate"),
            (F.col("hops") + 1).alias("hops"),
            F.array_union(F.col("seen"), F.array(F.col("at"))).alias("seen"),
        )
        if paths.isEmpty():
            break
    starts = quotes.select(F.col("q_from").alias("from_currency")).distinct()
    found = done.select(F.col("start").alias("from_currency"), "hops", "rate")
    rows = starts.join(found, "from_currency", "left")
    return rows.select(
        "from_currency",
        F.when(F.col("from_currency") == target, F.lit(0)).otherwise(F.col("hops")).cast("int").alias("hops"),
        F.when(F.col("from_currency") == target, F.lit(1.0)).otherwise(F.col("rate")).alias("rate_to_euro"),
    )


# --- reservations -------------------------------------------------------------


def coverage_rows(t: Tables) -> DataFrame:
    """Reservation coverage rows (the ``zmb25_view`` rows)."""
    return coverage_frame(reservation_lines(t))


def reservation_shortfalls(spark: SparkSession, base) -> DataFrame:
    """Open lines that own stock cannot cover, and whether similar stock could."""
    rows = coverage_rows(tables_of(spark, base)).where(
        (F.col("corrected_remaining_quantity") > 0) & (F.col("leftover_stock") < 0)
    )
    return rows.select(
        "location_id",
        "reservation_id",
        "reservation_item_id",
        "material_id",
        "material_category",
        "delivery_date",
        "corrected_remaining_quantity",
        "leftover_stock",
        "leftover_similar_stock",
        F.least(F.col("corrected_remaining_quantity"), -F.col("leftover_stock")).alias("shortfall"),
        (F.col("leftover_similar_stock") >= 0).alias("covered_by_similar"),
    )


def reservation_coverage_history(spark: SparkSession, base) -> DataFrame:
    """Reservation coverage as of each archived month end, with each line's
    shortfall and that of the month before. Stock is that month's history."""
    t = tables_of(spark, base)
    place = ["month_of_snapshot", "plant_id", "warehouse_id"]
    history = t.mcba.distinct().withColumnRenamed("month_of_stock", "month_of_snapshot")
    shared_dir(spark)
    own = history.groupBy(*place, "material_id").agg(F.sum("stock_quantity").alias("total_stock")).checkpoint()  # read by two joins
    pool = with_material_category(own, t.picps).groupBy(*place, "material_category").agg(F.sum("total_stock").alias("total_similar_stock"))
    lines = with_material_category(t.zmb25_history, t.picps).join(own, [*place, "material_id"], "left")
    lines = lines.join(pool, [*place, "material_category"], "left").withColumns({
        "effective_delivery_date": F.coalesce("delivery_date", "required_date"),
        "corrected_remaining_quantity": open_quantity("is_deleted", "is_final_issue", "remaining_quantity"),
        **{c: F.coalesce(c, F.lit(0.0)) for c in ("total_stock", "total_similar_stock")},
    })
    lines = with_leftovers(lines, place)
    short = (F.col("corrected_remaining_quantity") > 0) & (F.col("leftover_stock") < 0)
    lines = lines.withColumn("shortfall", F.when(short, F.least("corrected_remaining_quantity", -F.col("leftover_stock"))).otherwise(0.0))
    months = Window.partitionBy("reservation_id", "reservation_item_id").orderBy("month_of_snapshot")
    follows = F.lag("month_of_snapshot").over(months) == add_months_text("month_of_snapshot", -1)
    return lines.select(
        "month_of_snapshot",
        location_id("plant_id", "warehouse_id").alias("location_id"),
        "reservation_id",
        "reservation_item_id",
        "material_id",
        "material_category",
        F.col("effective_delivery_date").alias("delivery_date"),
        "corrected_remaining_quantity",
        "total_stock",
        "leftover_stock",
        "total_similar_stock",
        "leftover_similar_stock",
        "shortfall",
        F.when(follows, F.lag("shortfall").over(months)).alias("previous_shortfall"),
    )


def reservation_change_log(spark: SparkSession, base) -> DataFrame:
    """What happened to each reservation line from one archived snapshot to the
    next: added, removed, or changed, with the columns that differ."""
    rows = tables_of(spark, base).zmb25_history
    in_order = Window.orderBy("month_of_snapshot")  # over a row for each snapshot
    months = rows.select("month_of_snapshot").distinct().select(
        "month_of_snapshot", F.lag("month_of_snapshot").over(in_order).alias("before"), F.lead("month_of_snapshot").over(in_order).alias("after")
    )
    key = ["reservation_id", "reservation_item_id"]
    compared = [c for c in rows.columns if c not in ("month_of_snapshot", *key)]
    versions = Window.partitionBy(*key).orderBy("month_of_snapshot")
    rows = rows.join(bounded_broadcast(months), "month_of_snapshot").withColumns({
        "old": F.when(F.lag("month_of_snapshot").over(versions) == F.col("before"), F.lag(F.struct(*compared)).over(versions)),
        "gone": F.col("after").isNotNull() & ~F.lead("month_of_snapshot").over(versions).eqNullSafe(F.col("after")),
    })
    differing = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in compared])
    due = F.coalesce("delivery_date", "required_date")

    def entry(month, change, columns, remaining, dates):
        return F.struct(F.col(month).alias("month_of_snapshot"), *key, F.lit(change).alias("change"), columns.alias("changed_columns"),
                        remaining[0].alias("remaining_before"), remaining[1].alias("remaining_after"),
                        dates[0].alias("due_before"), dates[1].alias("due_after"))

    none, number, day = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("date")
    remaining = F.col("remaining_quantity")
    added = entry("month_of_snapshot", "added", none, (number, remaining), (day, due))
    changed = entry("month_of_snapshot", "changed", differing, (F.col("old.remaining_quantity"), remaining),
                    (F.coalesce("old.delivery_date", "old.required_date"), due))
    removed = entry("after", "removed", none, (remaining, number), (due, day))
    entries = F.array(
        F.when(F.col("old").isNull() & F.col("before").isNotNull(), added).when(F.col("old").isNotNull() & (differing != ""), changed),
        F.when(F.col("gone"), removed),
    )
    return rows.select(F.explode(F.array_compact(entries)).alias("entry")).select("entry.*")


def category_shortfall_summary(spark: SparkSession, base) -> DataFrame:
    """Open demand against similar-material stock per location and category."""
    rows = reservation_lines(tables_of(spark, base)).where(F.col("corrected_remaining_quantity") > 0)
    agg = rows.groupBy("location_id", "material_category").agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.sum("corrected_remaining_quantity").alias("open_quantity"),
        F.max("total_similar_stock").alias("total_similar_stock"),
    )
    return agg.withColumn(
        "uncovered_quantity", F.greatest(F.lit(0.0), F.col("open_quantity") - F.col("total_similar_stock"))
    )


def reservation_backlog_by_location(spark: SparkSession, base) -> DataFrame:
    """Open reservation workload per location and delivery month."""
    rows = coverage_rows(tables_of(spark, base))
    is_open = F.col("corrected_remaining_quantity") > 0
    return rows.groupBy("location_id", month_of("delivery_date").alias("delivery_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_open).alias("open_lines"),
        F.sum(F.when(is_open, F.col("corrected_remaining_quantity"))).alias("open_quantity"),
        F.count_if(is_open & (F.col("leftover_stock") < 0)).alias("short_lines"),
        F.count_if(is_open & (F.col("leftover_similar_stock") < 0)).alias("short_after_similar"),
    )


def reservation_fulfilment(spark: SparkSession, base) -> DataFrame:
    """Per reservation, the required quantity against the quantity issued by
    movements that cite it."""
    t = tables_of(spark, base)
    lines = t.zmb25.distinct().withColumn("reservation_id", F.trim("reservation_id"))
    per_res = lines.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("required_quantity").alias("required_quantity")
    )
    issued = (
        consumption_movements(t)
        .where(F.col("reservation_id").isNotNull())
        .groupBy(F.trim("reservation_id").alias("reservation_id"))
        .agg((-F.sum("quantity")).alias("__issued"))
    )
    rows = per_res.join(issued, "reservation_id", "left")
    issued_q = F.coalesce(F.col("__issued"), F.lit(0.0))
    return rows.select(
        "reservation_id",
        "lines",
        "required_quantity",
        issued_q.alias("issued_quantity"),
        F.when(F.col("required_quantity") != 0, issued_q / F.col("required_quantity")).alias("fulfilment"),
    )


def reservation_lead_times(spark: SparkSession, base) -> DataFrame:
    """Days from reservation creation to delivery per location: count, mean,
    and nearest-rank median and 90th percentile."""
    t = tables_of(spark, base)
    lines = t.zmb25.distinct()
    lead = F.datediff(F.coalesce("delivery_date", "required_date"), F.col("creation_date"))
    rows = lines.select(location_id("plant_id", "warehouse_id").alias("location_id"), lead.alias("days")).where(
        F.col("days").isNotNull()
    )
    stats = rows.groupBy("location_id").agg(F.count(F.lit(1)).alias("lines"), F.avg("days").alias("mean_days"))
    ranks = nearest_rank_values(rows, "location_id", "days", {"median_days": 0.5, "p90_days": 0.9})
    return stats.join(ranks, "location_id").select(
        "location_id",
        "lines",
        "mean_days",
        F.col("median_days").cast("int").alias("median_days"),
        F.col("p90_days").cast("int").alias("p90_days"),
    )


def abc_classification(spark: SparkSession, base, a: float = 0.80, b: float = 0.95) -> DataFrame:
    """Materials classed A, B or C by their cumulative share of total
    consumption value in euro."""
    t = tables_of(spark, base)
    values = (
        material_consumption_frame(t)
        .groupBy("material_id")
        .agg(F.sum("consumed_value_euro").alias("consumption_value_euro"))
        .where(F.col("consumption_value_euro") > 0)
    )
    total = values.agg(F.sum("consumption_value_euro")).scalar()
    ranked = prefix_aggregate(
        values,
        [],
        [F.col("consumption_value_euro").desc(), F.col("material_id").asc_nulls_first()],
        "consumption_value_euro",
        "__running",
    )
    share = F.col("__running") / total
    first = F.col("__running") == F.col("consumption_value_euro")
    return ranked.select(
        "material_id",
        "consumption_value_euro",
        share.alias("cumulative_share"),
        F.when(first | (share <= a), "A").when(share <= b, "B").otherwise("C").alias("abc_class"),
    )


# --- added reports ------------------------------------------------------------------


def stock_value_by_currency(spark: SparkSession, base) -> DataFrame:
    """Current positive stock per location currency: its value in local
    currency and in euro and its share of all euro value, to show exposure to
    each currency. Locations without a currency or rate form their own group."""
    t = tables_of(spark, base)
    rows = current_valuation_rows(t)
    currencies = t.locations.select("plant_id", "warehouse_id", F.upper(F.rtrim("currency")).alias("currency"))
    rows = rows.join(bounded_broadcast(currencies.distinct()), ["plant_id", "warehouse_id"], "left")
    total = rows.agg(F.sum("stock_value_euro")).scalar()
    return rows.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("stock_value").alias("stock_value_local"),
        F.sum("stock_value_euro").alias("stock_value_euro"),
    ).withColumn("share_of_euro_value", F.try_divide(F.col("stock_value_euro"), total))


def master_data_quality(spark: SparkSession, base) -> DataFrame:
    """Per material group of the master: materials, stub rows, missing
    descriptions and units, and materials without a similarity group or mono
    category, for the stewards of master data."""
    t = tables_of(spark, base)
    master = t.zmm001
    in_groups = t.picps.select("material_id").distinct().withColumn("__grouped", F.lit(True))
    in_monos = t.monos_categories.select("material_id").distinct().withColumn("__mono", F.lit(True))
    rows = master.join(in_groups, "material_id", "left").join(in_monos, "material_id", "left")
    stub = (F.col("material_group") == "0000000") & (F.col("material_type") == "0000")
    return rows.groupBy("material_group").agg(
        F.count(F.lit(1)).alias("materials"),
        F.count_if(F.coalesce(stub, F.lit(False))).alias("stub_rows"),
        F.count_if(F.col("material_description").isNull()).alias("missing_description"),
        F.count_if(F.col("unit").isNull()).alias("missing_unit"),
        F.count_if(F.col("__grouped").isNull()).alias("without_similarity_group"),
        F.count_if(F.col("__mono").isNull()).alias("without_mono_category"),
    )


def stock_value_change_attribution(spark: SparkSession, base) -> DataFrame:
    """Month-over-month change of stock value in euro per location, split into
    a quantity effect (change in quantity at the previous month's unit value)
    and a price effect (change in unit value on the current quantity), summed
    over the location's materials. History rows pair with the same plant,
    warehouse and material one calendar month earlier; rows without such a
    pair, or with a zero or missing quantity on either side, are left out."""
    t = tables_of(spark, base)
    keys = ["plant_id", "warehouse_id", "material_id"]
    rows = history_in_euro(t).select(
        *keys, "location_id", "month_of_stock", "stock_quantity", "stock_value_euro"
    ).where(
        (F.col("stock_quantity") != 0) & F.col("stock_value_euro").isNotNull()
    )
    previous = rows.select(
        *keys,
        add_months_text("month_of_stock", 1).alias("month_of_stock"),
        F.col("stock_quantity").alias("__q0"),
        F.col("stock_value_euro").alias("__v0"),
    )
    pairs = rows.join(previous, [*keys, "month_of_stock"], "inner")
    p0 = F.col("__v0") / F.col("__q0")
    p1 = F.col("stock_value_euro") / F.col("stock_quantity")
    return pairs.groupBy("location_id", "month_of_stock").agg(
        F.count(F.lit(1)).alias("materials"),
        F.sum(F.col("stock_value_euro") - F.col("__v0")).alias("value_change_euro"),
        F.sum((F.col("stock_quantity") - F.col("__q0")) * p0).alias("quantity_effect_euro"),
        F.sum(F.col("stock_quantity") * (p1 - p0)).alias("price_effect_euro"),
    )
