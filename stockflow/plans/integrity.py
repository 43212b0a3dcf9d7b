"""Integrity checks and repairs of the declared schema.

Checks return the violations as DataFrames: repeated primary keys, nulls in
required columns, over-wide strings, and orphan rows of the fourteen
foreign keys. Repairs add stub rows so that every fact finds its master,
similarity group, mono category, plant valuation and planning row; each
returns the repaired table (given rows unchanged plus the stubs).

Every check is a single aggregation or anti join per table, so it scans each
table once and shuffles only keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.codes import norm_code
from ..operators.enrich import bounded_broadcast
from ..operators.skew import spread
from ..schema import (
    EXPORT_PREFIXES,
    FOREIGN_KEYS,
    MATERIAL_FACT_TABLES,
    STUB_DATE,
    STUB_MATERIAL_GROUP,
    STUB_MATERIAL_TYPE,
    STUB_MONO_CATEGORY,
    TABLES,
)
from ..sources.tables import Tables
from .views import tables_of, used_materials

# Parents that never grow with the data and may be broadcast after a size check.
FIXED_LOOKUPS = ("locations", "movement_types", "zfi")


def _key_text(cols) -> F.Column:
    """Key parts joined with '|', a null part as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def primary_key_violations(spark: SparkSession, base) -> DataFrame:
    """Declared primary keys held by more than one row, per table."""
    t = tables_of(spark, base)
    parts = []
    for name, table in TABLES.items():
        keys = getattr(t, name).select(_key_text(table.key).alias("key_value"))
        parts.append(
            spread(keys, ["key_value"]).groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "rows")
        )
    return _union(parts)


def _unpivot_counts(df: DataFrame, name: str, counts: dict[str, F.Column], label: str, value: str) -> DataFrame:
    """One aggregation pass over ``df``, then one row per column with a non-zero count."""
    if not counts:
        return None
    row = df.agg(*[c.alias(k) for k, c in counts.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in counts)
    return (
        row.selectExpr(f"stack({len(counts)}, {stack}) AS ({label}, {value})")
        .where(F.col(value) > 0)
        .select(F.lit(name).alias("table_name"), label, value)
    )


def required_column_violations(spark: SparkSession, base) -> DataFrame:
    """Nulls in required columns, per table and column. A null or empty
    warehouse of a fact table means the default store and is not a violation."""
    t = tables_of(spark, base)
    parts = []
    for name, table in TABLES.items():
        df = getattr(t, name)
        counts = {c: F.count_if(F.col(c).isNull()) for c in table.required}
        parts.append(_unpivot_counts(df, name, counts, "column_name", "null_rows"))
    return _union([p for p in parts if p is not None])


def width_violations(spark: SparkSession, base) -> DataFrame:
    """Values longer than their column's declared width (characters after
    trailing blanks are removed), per table and column."""
    t = tables_of(spark, base)
    parts = []
    for name, table in TABLES.items():
        df = t.raw(name)
        counts = {
            c.name: F.count_if(F.length(F.rtrim(F.col(c.name))) > c.width)
            for c in table.columns
            if c.width is not None and isinstance(c.dtype, T.StringType)
        }
        parts.append(_unpivot_counts(df, name, counts, "column_name", "rows"))
    return _union([p for p in parts if p is not None])


def _fk_frames(t: Tables, fk):
    """Child keys with their row counts (null key parts dropped), and the
    distinct parent keys. Counting child keys first means the anti join
    shuffles one row per distinct key instead of every fact row, and a hot
    key costs one row."""
    cols = list(fk.child_cols)
    # One count over all key columns the child's constraints use: every
    # constraint of that child starts from the same aggregate, which Spark
    # computes once (the identical exchange is reused).
    all_cols = sorted({c for k in FOREIGN_KEYS if k.child == fk.child for c in k.child_cols})
    counted = getattr(t, fk.child).select(*[norm_code(c).alias(c) for c in all_cols])
    counted = counted.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("__rows"))
    child = counted.dropna(subset=cols).groupBy(*cols).agg(F.sum("__rows").alias("__rows"))
    parent = getattr(t, fk.parent).select(
        *[norm_code(p).alias(c) for p, c in zip(fk.parent_cols, fk.child_cols)]
    ).distinct()
    if fk.parent in FIXED_LOOKUPS:
        parent = bounded_broadcast(parent)
    return child, parent


def orphans(t: Tables, fk) -> DataFrame:
    """Distinct child keys that no parent row has, with ``__rows``, the
    number of child rows holding each; a key with a null part is never an
    orphan."""
    child, parent = _fk_frames(t, fk)
    return child.join(parent, list(fk.child_cols), "left_anti")


def foreign_key_audit(spark: SparkSession, base) -> DataFrame:
    """Orphan row count of each of the fourteen foreign keys (zero included).

    Per child table, the key columns of all its constraints are counted once
    (partial aggregation, one row per distinct key combination); each
    constraint then adds a found-in-parent flag by a left join of those
    distinct keys, and one aggregation sums the child rows of every
    constraint whose key is complete but unmatched."""
    t = tables_of(spark, base)
    parts = []
    for child in dict.fromkeys(fk.child for fk in FOREIGN_KEYS):
        fks = [fk for fk in FOREIGN_KEYS if fk.child == child]
        cols = sorted({c for fk in fks for c in fk.child_cols})
        rows = getattr(t, child).select(*[norm_code(c).alias(c) for c in cols])
        rows = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("__rows"))
        counts = []
        for i, fk in enumerate(fks):
            parent = getattr(t, fk.parent).select(
                *[norm_code(p).alias(c) for p, c in zip(fk.parent_cols, fk.child_cols)]
            ).distinct().withColumn(f"__found{i}", F.lit(True))
            if fk.parent in FIXED_LOOKUPS:
                parent = bounded_broadcast(parent)
            rows = rows.join(parent, list(fk.child_cols), "left")
            complete = F.lit(True)
            for c in fk.child_cols:
                complete = complete & F.col(c).isNotNull()
            orphan = complete & F.col(f"__found{i}").isNull()
            counts.append(F.coalesce(F.sum(F.when(orphan, F.col("__rows"))), F.lit(0)).cast("bigint").alias(fk.name))
        row = rows.agg(*counts)
        stack = ", ".join(f"'{fk.name}', `{fk.name}`" for fk in fks)
        parts.append(row.selectExpr(f"stack({len(fks)}, {stack}) AS (constraint_name, orphan_rows)"))
    return _union(parts)


def foreign_key_orphans(spark: SparkSession, base) -> DataFrame:
    """Each distinct orphan key per constraint, with the child rows holding it."""
    t = tables_of(spark, base)
    parts = [
        orphans(t, fk).select(
            F.lit(fk.name).alias("constraint_name"),
            _key_text(fk.child_cols).alias("orphan_key"),
            F.col("__rows").alias("child_rows"),
        )
        for fk in FOREIGN_KEYS
    ]
    return _union(parts)


# --- repairs -----------------------------------------------------------------


def new_materials(t: Tables) -> DataFrame:
    """Distinct non-null material IDs of the facts that no master row has."""
    master = t.zmm001.select("material_id")
    return used_materials(t).where(F.col("material_id").isNotNull()).join(master, "material_id", "left_anti")


def material_stubs(materials: DataFrame) -> DataFrame:
    return materials.select(
        "material_id",
        F.lit(None).cast("string").alias("material_description"),
        F.lit(STUB_MATERIAL_GROUP).alias("material_group"),
        F.lit(None).cast("string").alias("material_group_description"),
        F.lit(None).cast("string").alias("unit"),
        F.lit(STUB_MATERIAL_TYPE).alias("material_type"),
        F.lit(STUB_DATE).alias("created_date"),
        F.lit(STUB_DATE).alias("last_change_date"),
    )


def repaired_master(t: Tables) -> DataFrame:
    """zmm001 as given plus a stub for every material the facts use and it lacks."""
    return t.raw("zmm001").unionByName(material_stubs(new_materials(t)))


def _master_ids(t: Tables) -> DataFrame:
    """Distinct normalised material IDs of the master after stubs are added."""
    master = t.with_tables(zmm001=repaired_master(t)).zmm001
    return master.select("material_id").where(F.col("material_id").isNotNull()).distinct()


def group_stubs(t: Tables) -> DataFrame:
    """A one-member similarity group for every master material (stubs
    included) that has none."""
    missing = _master_ids(t).join(t.picps.select("material_id"), "material_id", "left_anti")
    return missing.select(F.col("material_id").alias("pic_number"), "material_id")


def mono_stubs(t: Tables) -> DataFrame:
    """NOT MONO for every master material (stubs included) without a category."""
    missing = _master_ids(t).join(t.monos_categories.select("material_id"), "material_id", "left_anti")
    return missing.select("material_id", F.lit(STUB_MONO_CATEGORY).alias("monos_category"))


SP99_KEY = ["plant_id", "material_id", "month_of_stock"]


def valuation_stubs(keys: DataFrame) -> DataFrame:
    return keys.select(
        "material_id",
        F.lit(None).cast("double").alias("quantity"),
        F.lit(None).cast("string").alias("unit"),
        F.lit(None).cast("double").alias("total_euro_value"),
        F.lit(None).cast("string").alias("currency"),
        "plant_id",
        "month_of_stock",
    )


def valuation_gaps(t: Tables) -> DataFrame:
    """An empty valuation for every history key (plant, material, month) that sp99 lacks."""
    keys = t.mcba.select(*SP99_KEY).dropna().distinct()
    return valuation_stubs(keys.join(t.sp99.select(*SP99_KEY), SP99_KEY, "left_anti"))


def planning_stubs(t: Tables) -> DataFrame:
    """An empty planning row per stocked warehouse and material that zmrp lacks."""
    keys = t.mb52.select("warehouse_id", "material_id").dropna().distinct()
    new = keys.join(t.zmrp.select("warehouse_id", "material_id"), ["warehouse_id", "material_id"], "left_anti")
    return new.select(
        "warehouse_id",
        F.lit(None).cast("string").alias("mrp_priority"),
        F.lit(None).cast("double").alias("proposed_quantity"),
        F.lit(None).cast("double").alias("average_price"),
        "material_id",
        F.lit(None).cast("string").alias("mrp_type"),
    )


def master_stubs(t: Tables) -> DataFrame:
    return material_stubs(new_materials(t))


# Repairs in the order they must run: name, repaired table, new rows.
REPAIRS = (
    ("backfill_materials", "zmm001", master_stubs),
    ("backfill_material_groups", "picps", group_stubs),
    ("backfill_mono_categories", "monos_categories", mono_stubs),
    ("backfill_valuations", "sp99", valuation_gaps),
    ("backfill_planning", "zmrp", planning_stubs),
)


def repaired_tables(t: Tables) -> Tables:
    """All five repairs applied in order, as a lazy view of the tables."""
    for _, table, stubs in REPAIRS:
        t = t.with_tables(**{table: t.raw(table).unionByName(stubs(t))})
    return t


def missing_materials_by_source(spark: SparkSession, base) -> DataFrame:
    """For each material missing from the master, the fact tables that use
    it and how many rows, and whether it is worth re-extracting."""
    t = tables_of(spark, base)
    master = t.zmm001.select("material_id")
    parts = [
        getattr(t, name)
        .where(F.col("material_id").isNotNull())
        .groupBy("material_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("material_id", F.lit(name).alias("source_table"), "rows")
        for name in MATERIAL_FACT_TABLES
    ]
    used = _union(parts)
    return used.join(master, "material_id", "left_anti").select(
        "material_id", "source_table", "rows", exportable(F.col("material_id")).alias("exportable")
    )


def exportable(material: F.Column) -> F.Column:
    """True when the ID starts with one of the prefixes worth re-extracting."""
    return material.substr(1, 1).isin(*EXPORT_PREFIXES)


def exportable_missing_materials(t: Tables) -> DataFrame:
    """Missing materials (nulls excluded) whose prefix is worth re-extracting."""
    return new_materials(t).where(exportable(F.col("material_id")))
