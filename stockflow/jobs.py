"""Every query of the package by name, each a function of ``(spark, base)``
where ``base`` is the folder holding the twelve tables as Parquet.

``python -m stockflow <name> <base>`` runs one and prints its rows.
"""

from __future__ import annotations

from .models import deletion_risk, forecast, similarity
from .plans import allocation, integrity, pipelines, reports, sketches, stock_flows, views

JOBS = {
    "stock_on_hand": views.stock_on_hand,
    "current_stock_valuation": views.current_stock_valuation,
    "reservation_coverage": views.reservation_coverage,
    "movements_in_euro": views.movements_in_euro,
    "material_dimension": views.material_dimension,
    "stock_history_in_euro": views.stock_history_in_euro,
    "planning_priority_by_location": views.planning_priority_by_location,
    "location_dimension": views.location_dimension,
    "missing_materials": views.missing_materials,
    "publish_views": views.publish_views,
    "primary_key_violations": integrity.primary_key_violations,
    "required_column_violations": integrity.required_column_violations,
    "width_violations": integrity.width_violations,
    "foreign_key_audit": integrity.foreign_key_audit,
    "foreign_key_orphans": integrity.foreign_key_orphans,
    "backfill_materials": pipelines.backfill_materials,
    "backfill_material_groups": pipelines.backfill_material_groups,
    "backfill_mono_categories": pipelines.backfill_mono_categories,
    "backfill_valuations": pipelines.backfill_valuations,
    "backfill_planning": pipelines.backfill_planning,
    "missing_materials_by_source": integrity.missing_materials_by_source,
    "last_real_movement": reports.last_real_movement,
    "monthly_movement_summary": reports.monthly_movement_summary,
    "material_consumption_monthly": reports.material_consumption_monthly,
    "running_stock_balance": reports.running_stock_balance,
    "duplicate_movements": reports.duplicate_movements,
    "late_arriving_movements": reports.late_arriving_movements,
    "top_moving_materials": reports.top_moving_materials,
    "unit_price_outliers": reports.unit_price_outliers,
    "similar_material_stock": reports.similar_material_stock,
    "slow_moving_stock": reports.slow_moving_stock,
    "stock_ageing_buckets": reports.stock_ageing_buckets,
    "material_group_stock_summary": reports.material_group_stock_summary,
    "planning_vs_stock": reports.planning_vs_stock,
    "negative_stock": reports.negative_stock,
    "days_of_cover": reports.days_of_cover,
    "stock_value_by_location_month": reports.stock_value_by_location_month,
    "valuation_gap_by_location_month": reports.valuation_gap_by_location_month,
    "month_over_month_stock_change": reports.month_over_month_stock_change,
    "mcba_movement_reconciliation": reports.mcba_movement_reconciliation,
    "stock_turnover_by_plant": reports.stock_turnover_by_plant,
    "stock_value_rollup": reports.stock_value_rollup,
    "mono_category_stock": reports.mono_category_stock,
    "location_exchange_rates": reports.location_exchange_rates,
    "currency_rate_to_euro": reports.currency_rate_to_euro,
    "reservation_shortfalls": reports.reservation_shortfalls,
    "category_shortfall_summary": reports.category_shortfall_summary,
    "reservation_backlog_by_location": reports.reservation_backlog_by_location,
    "reservation_fulfilment": reports.reservation_fulfilment,
    "reservation_lead_times": reports.reservation_lead_times,
    "abc_classification": reports.abc_classification,
    "stock_value_by_currency": reports.stock_value_by_currency,
    "stock_redistribution_plan": stock_flows.stock_redistribution_plan,
    "stock_receipt_layers": stock_flows.stock_receipt_layers,
    "movement_type_mix_by_project": reports.movement_type_mix_by_project,
    "reservation_coverage_history": reports.reservation_coverage_history,
    "stockout_periods": stock_flows.stockout_periods,
    "reservation_change_log": reports.reservation_change_log,
    "master_data_quality": reports.master_data_quality,
    "stock_value_change_attribution": reports.stock_value_change_attribution,
    "approx_distinct_materials_per_location": sketches.approx_distinct_materials_per_location,
    "approx_movement_value_quantiles": sketches.approx_movement_value_quantiles,
    "heavy_hitter_materials": sketches.heavy_hitter_materials,
    "reservation_allocation": allocation.reservation_allocation,
    "reservation_deletion_risk": deletion_risk.reservation_deletion_risk,
    "demand_forecast_monthly": forecast.demand_forecast_monthly,
    "material_similarity_groups": similarity.material_similarity_groups,
    "load_seed_tables": pipelines.seed_lookups,
    "archive_reservation_snapshot": pipelines.archive_reservation_snapshot,
    "repair_integrity": pipelines.repair_integrity,
    "export_missing_materials": pipelines.export_missing_materials_file,
}
