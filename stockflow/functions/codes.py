"""Column expressions shared by every job: code normalisation, labels,
open quantities and money conversions. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import DEFAULT_WAREHOUSE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c) -> Column:
    """A code compared trimmed of trailing blanks and upper-cased."""
    return F.upper(F.rtrim(_col(c)))


def norm_warehouse(c) -> Column:
    """A warehouse code where null or empty means the default store."""
    n = norm_code(c)
    return F.when(n.isNull() | (n == F.lit("")), F.lit(DEFAULT_WAREHOUSE)).otherwise(n)


def location_id(plant, warehouse) -> Column:
    """Plant and warehouse codes joined with no separator; a null part is empty."""
    return F.concat_ws("", _col(plant), _col(warehouse))


def code_label(code, name) -> Column:
    """``code - name`` where a null part counts as empty and the separator stays."""
    return F.concat_ws("", _col(code), F.lit(" - "), _col(name))


def open_quantity(is_deleted, is_final_issue, remaining) -> Column:
    """Quantity a reservation line still needs: 0 when deleted, finally issued
    or nothing remains; otherwise the remaining quantity (null stays null)."""
    closed = (_col(is_deleted) == F.lit(True)) | (_col(is_final_issue) == F.lit(True)) | (_col(remaining) <= 0)
    return F.when(F.coalesce(closed, F.lit(False)), F.lit(0.0)).otherwise(_col(remaining))


def unit_price(total, quantity) -> Column:
    """Total over quantity; null when the quantity is 0 or null."""
    return F.try_divide(_col(total), _col(quantity))


def month_of(d) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def add_months_text(month, n: int) -> Column:
    """Shift a ``yyyy-MM`` month by ``n`` calendar months; null if malformed."""
    return F.date_format(F.add_months(F.try_to_date(F.concat(_col(month), F.lit("-01"))), n), "yyyy-MM")
