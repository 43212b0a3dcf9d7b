"""Monthly consumption forecast per material.

Simple exponential smoothing of each material's whole consumption history,
months without consumption counting as zero. With weights
w_k = alpha * (1 - alpha)^k for the month k months before the last history
month, which add up to one, the smoothed level is sum(w_k * q_k): one weighted
aggregation per material, so no
material's history is gathered into one task. The level is the forecast
for each of the next ``horizon`` months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.reports import material_consumption_frame
from ..plans.views import tables_of


def _month_index(month: F.Column) -> F.Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def _month_text(index: F.Column) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def demand_forecast_monthly(
    spark: SparkSession, base, alpha: float = 0.3, horizon: int = 3
) -> DataFrame:
    """Forecast consumed quantity per material for the next ``horizon`` months."""
    monthly = material_consumption_frame(tables_of(spark, base)).where(F.col("month").isNotNull())
    last = monthly.agg(F.max(_month_index(F.col("month")))).scalar()
    history = monthly.withColumn("__back", F.lit(last) - _month_index(F.col("month")))
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("__back"))
    levels = history.groupBy("material_id").agg(
        F.sum(weight * F.coalesce("consumed_quantity", F.lit(0.0))).alias("forecast_quantity"),
        F.count(F.lit(1)).alias("history_months"),
    )
    ahead = levels.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "material_id",
        _month_text(F.lit(last) + F.col("months_ahead")).alias("forecast_month"),
        "months_ahead",
        "forecast_quantity",
        "history_months",
    )
