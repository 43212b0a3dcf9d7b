"""Declared schema of the inventory warehouse.

Twelve tables, their column types, character widths, required columns and
primary keys, the fourteen foreign keys between them, and the business
constants the views rely on. Everything else in the package reads these
declarations instead of repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import types as T

# Warehouse code used when a fact row names none.
DEFAULT_WAREHOUSE = "USTK"

# Movement types that do not count as a real movement of stock
# (initial entries and inventory adjustments).
EXCLUDED_MOVEMENT_TYPES = ("561", "562", "565", "951", "952", "998", "999")

# Last-movement date shown when a stock position has no real movement.
NO_MOVEMENT_DATE = date(2018, 1, 1)

# Stub master row added for materials that facts use but the master lacks.
STUB_MATERIAL_GROUP = "0000000"
STUB_MATERIAL_TYPE = "0000"
STUB_DATE = date(1900, 1, 1)

# Category given to master materials that have no mono category.
STUB_MONO_CATEGORY = "NOT MONO"

# First characters of material IDs worth re-extracting from the source system.
EXPORT_PREFIXES = ("F", "4", "6")

# Columns holding plant, warehouse and material codes: compared trimmed of
# trailing blanks and upper-cased everywhere.
CODE_COLUMNS = ("plant_id", "warehouse_id", "material_id")


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None  # declared char/varchar size; None for text and non-strings
    required: bool = False


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    # Tables whose null or empty warehouse_id means the default store.
    defaults_warehouse: bool = False
    # How a refresh treats the table: "append", "replace" or "keep".
    refresh: str = "keep"
    # Columns that are codes in this table (normalised on read).
    codes: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


S, D, F8, I, L, B = T.StringType(), T.DateType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _c(name, dtype, width=None, required=False):
    return Column(name, dtype, width, required)


TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table(
            "zfi",
            (
                _c("from_currency", S, 3, True),
                _c("to_currency", S, 3),
                _c("valid_date", D),
                _c("exchange_rate", F8),
            ),
            key=("from_currency",),
            refresh="replace",
        ),
        Table(
            "locations",
            (
                _c("plant_id", S, 4, True),
                _c("warehouse_id", S, 4, True),
                _c("warehouse_location", S, 30),
                _c("warehouse_name", S, 20),
                _c("plant_name", S, 20),
                _c("country_code", S, 2),
                _c("country", S, 15),
                _c("continent", S, 15),
                _c("currency", S, 3),
                _c("project", S, 15),
            ),
            key=("plant_id", "warehouse_id"),
            codes=("plant_id", "warehouse_id"),
        ),
        Table(
            "movement_types",
            (
                _c("movement_type", S, 3, True),
                _c("is_used_in_reservations", B),
                _c("movement_type_group", S, 20),
            ),
            key=("movement_type",),
        ),
        Table(
            "picps",
            (_c("pic_number", S, 40, True), _c("material_id", S, 20, True)),
            key=("material_id",),
            codes=("material_id",),
        ),
        Table(
            "monos_categories",
            (_c("material_id", S, 20, True), _c("monos_category", S, 100, True)),
            key=("material_id",),
            codes=("material_id",),
        ),
        Table(
            "zmm001",
            (
                _c("material_id", S, 20, True),
                _c("material_description", S),
                _c("material_group", S, 15, True),
                _c("material_group_description", S),
                _c("unit", S, 10),
                _c("material_type", S, 4, True),
                _c("created_date", D, required=True),
                _c("last_change_date", D, required=True),
            ),
            key=("material_id",),
            codes=("material_id",),
        ),
        Table(
            "sp99",
            (
                _c("material_id", S, 20, True),
                _c("quantity", F8),
                _c("unit", S, 20),
                _c("total_euro_value", F8),
                _c("currency", S, 3),
                _c("plant_id", S, 4, True),
                _c("month_of_stock", S, 7, True),
            ),
            key=("plant_id", "material_id", "month_of_stock"),
            refresh="append",
            codes=("plant_id", "material_id"),
        ),
        Table(
            "mb52",
            (
                _c("plant_id", S, 4, True),
                _c("warehouse_id", S, 4, True),
                _c("material_id", S, 20, True),
                _c("unrestricted", F8),
                _c("blocked", F8),
                _c("in_transfer", F8),
                _c("in_transit", F8),
            ),
            key=("plant_id", "warehouse_id", "material_id"),
            defaults_warehouse=True,
            refresh="replace",
            codes=CODE_COLUMNS,
        ),
        Table(
            "mb51",
            (
                _c("movement_id", L, required=True),
                _c("plant_id", S, 4, True),
                _c("warehouse_id", S, 4),
                _c("material_id", S, 20, True),
                _c("quantity", F8),
                _c("movement_type", S, 3),
                _c("entry_date", D),
                _c("requisition_date", D),
                _c("movement_value", F8, required=True),
                _c("reservation_id", S, 15),
            ),
            key=("movement_id",),
            defaults_warehouse=True,
            refresh="append",
            codes=CODE_COLUMNS,
        ),
        Table(
            "mcba",
            (
                _c("plant_id", S, 4, True),
                _c("material_id", S, 20, True),
                _c("warehouse_id", S, 4, True),
                _c("mrp_type", S, 2),
                _c("month_of_stock", S, 7, True),
                _c("issued_quantity", F8),
                _c("received_quantity", F8),
                _c("stock_quantity", F8),
                _c("stock_value", F8),
                _c("received_value", F8),
                _c("issued_value", F8),
            ),
            key=("plant_id", "material_id", "warehouse_id", "month_of_stock"),
            defaults_warehouse=True,
            refresh="append",
            codes=CODE_COLUMNS,
        ),
        Table(
            "zmrp",
            (
                _c("warehouse_id", S, 4, True),
                _c("mrp_priority", S, 6),
                _c("proposed_quantity", F8),
                _c("average_price", F8),
                _c("material_id", S, 20, True),
                _c("mrp_type", S, 2),
            ),
            key=("warehouse_id", "material_id"),
            refresh="replace",
            codes=("warehouse_id", "material_id"),
        ),
        Table(
            "zmb25",
            (
                _c("plant_id", S, 4, True),
                _c("warehouse_id", S, 4),
                _c("reservation_id", S, 10, True),
                _c("reservation_item_id", I, required=True),
                _c("material_id", S, 20),
                _c("required_quantity", F8),
                _c("remaining_quantity", F8),
                _c("purchase_requisition", S, 15),
                _c("maintenance_order", S, 15),
                _c("destination_cost_centre", S, 10),
                _c("movement_type", S, 3),
                _c("is_deleted", B),
                _c("is_final_issue", B),
                _c("required_date", D),
                _c("delivery_date", D),
                _c("creation_date", D),
            ),
            key=("reservation_id", "reservation_item_id"),
            defaults_warehouse=True,
            refresh="replace",
            codes=CODE_COLUMNS,
        ),
    ]
}

TABLE_NAMES = tuple(TABLES)

# Tables that jobs of this package keep beside the twelve: reservation lines as
# they stood at each month end.
ARCHIVES: dict[str, Table] = {
    "zmb25_history": Table(
        "zmb25_history",
        (
            _c("month_of_snapshot", S, 7, True),
            _c("plant_id", S, 4, True),
            _c("warehouse_id", S, 4),
            _c("reservation_id", S, 10, True),
            _c("reservation_item_id", T.LongType(), required=True),
            _c("material_id", S, 20),
            _c("required_quantity", F8),
            _c("remaining_quantity", F8),
            _c("is_deleted", B),
            _c("is_final_issue", B),
            _c("required_date", D),
            _c("delivery_date", D),
        ),
        key=("month_of_snapshot", "reservation_id", "reservation_item_id"),
        defaults_warehouse=True,
        codes=CODE_COLUMNS,
    ),
}
DECLARED = {**TABLES, **ARCHIVES}

# Extracts loaded from CSV; the two lookups come from literal seed rows.
EXTRACT_TABLES = tuple(n for n in TABLE_NAMES if n not in ("locations", "movement_types"))
SEED_TABLES = ("locations", "movement_types")


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]


# The fourteen foreign keys of the schema, in declaration order.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("fk_mb51_movement_types", "mb51", ("movement_type",), "movement_types", ("movement_type",)),
    ForeignKey("fk_mb51_locations", "mb51", ("plant_id", "warehouse_id"), "locations", ("plant_id", "warehouse_id")),
    ForeignKey("fk_mb52_locations", "mb52", ("plant_id", "warehouse_id"), "locations", ("plant_id", "warehouse_id")),
    ForeignKey("fk_mcba_locations", "mcba", ("plant_id", "warehouse_id"), "locations", ("plant_id", "warehouse_id")),
    ForeignKey("fk_zmb25_locations", "zmb25", ("plant_id", "warehouse_id"), "locations", ("plant_id", "warehouse_id")),
    ForeignKey("fk_locations_zfi", "locations", ("currency",), "zfi", ("from_currency",)),
    ForeignKey("fk_mb51_zmm001", "mb51", ("material_id",), "zmm001", ("material_id",)),
    ForeignKey("fk_mb52_zmm001", "mb52", ("material_id",), "zmm001", ("material_id",)),
    ForeignKey("fk_mcba_zmm001", "mcba", ("material_id",), "zmm001", ("material_id",)),
    ForeignKey("fk_zmb25_zmm001", "zmb25", ("material_id",), "zmm001", ("material_id",)),
    ForeignKey("fk_zmm001_picps", "zmm001", ("material_id",), "picps", ("material_id",)),
    ForeignKey("fk_zmm001_monos_categories", "zmm001", ("material_id",), "monos_categories", ("material_id",)),
    ForeignKey(
        "fk_mcba_sp99",
        "mcba",
        ("plant_id", "material_id", "month_of_stock"),
        "sp99",
        ("plant_id", "material_id", "month_of_stock"),
    ),
    ForeignKey("fk_mb52_zmrp", "mb52", ("warehouse_id", "material_id"), "zmrp", ("warehouse_id", "material_id")),
)

# Tables holding material IDs whose absence from the master is reported.
MATERIAL_FACT_TABLES = ("mb51", "mb52", "zmb25", "mcba", "zmrp")
