"""Approximate summaries stay inside their error bounds; the deletion model
beats chance on held-out lines; forecasts and group proposals are well formed."""

import math

from pyspark.sql import functions as F

from stockflow.functions.codes import location_id
from stockflow.models import deletion_risk, forecast, similarity
from stockflow.plans import reports, sketches
from stockflow.sources.tables import Tables


def test_distinct_materials_within_bounds(spark, sf001):
    got = {r.location_id: r.distinct_materials for r in sketches.approx_distinct_materials_per_location(spark, sf001).collect()}
    moves = Tables(spark, sf001).mb51
    exact = {
        r.location_id: r.n
        for r in moves.groupBy(location_id("plant_id", "warehouse_id").alias("location_id"))
        .agg(F.countDistinct("material_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    rows = sketches.approx_movement_value_quantiles(spark, sf001).collect()
    values = {}
    for r in Tables(spark, sf001).raw("mb51").where(F.col("movement_value").isNotNull()).select(
        "movement_type", "movement_value"
    ).collect():
        values.setdefault(r.movement_type, []).append(r.movement_value)
    assert {r.movement_type for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.movement_type])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters(spark, sf001):
    got = {r.material_id: r.movements for r in sketches.heavy_hitter_materials(spark, sf001).collect()}
    moves = Tables(spark, sf001).mb51.where(F.col("material_id").isNotNull())
    total = moves.count()
    exact = {r.material_id: r["count"] for r in moves.groupBy("material_id").count().collect()}
    for m, n in exact.items():
        if n >= 0.01 * total:
            assert m in got and abs(got[m] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert m not in got


def test_deletion_model_beats_chance(spark, data_root):
    assert deletion_risk.held_out_auc(spark, f"{data_root}/sf0.1") >= 0.60


def test_deletion_scores_every_line(spark, sf001):
    scored = deletion_risk.reservation_deletion_risk(spark, sf001)
    lines = Tables(spark, sf001).zmb25.distinct().count()
    assert scored.count() == lines
    assert scored.where((F.col("deletion_probability") < 0) | (F.col("deletion_probability") > 1)).count() == 0


def test_forecast_shape(spark, sf001):
    rows = forecast.demand_forecast_monthly(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.material_id, []).append((r.months_ahead, r.forecast_month))
    assert all(sorted(a for a, _ in v) == [1, 2, 3] for v in by.values())
    assert {m for v in by.values() for _, m in v} == {"2022-01", "2022-02", "2022-03"}
    consumed = reports.material_consumption_monthly(spark, sf001).where("month is not null and material_id is not null")
    assert {r.material_id for r in consumed.select("material_id").distinct().collect()} <= by.keys()


def test_similarity_proposals_cover_ungrouped_materials(spark, sf001):
    t = Tables(spark, sf001)
    got = similarity.material_similarity_groups(spark, sf001)
    ungrouped = t.zmm001.join(t.picps, "material_id", "left_anti").select("material_id").distinct()
    assert got.select("material_id").distinct().count() == got.count()
    assert ungrouped.join(got, "material_id", "left_anti").count() == 0
    assert got.join(t.picps, "material_id", "left_semi").count() == 0
    assert got.where(F.col("proposed_group").isNull()).count() == 0
