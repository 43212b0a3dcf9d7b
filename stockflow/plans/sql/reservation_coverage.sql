-- Reservation lines with the own and similar stock left after earlier lines.
WITH z AS (SELECT DISTINCT * FROM n_zmb25),
cat_stock AS (
  SELECT m.plant_id, m.warehouse_id, coalesce(p.pic_number, m.material_id) AS material_category, sum(m.unrestricted) AS total
  FROM n_mb52 m LEFT JOIN (SELECT DISTINCT * FROM n_picps) p USING (material_id) GROUP BY ALL),
lines AS (
  SELECT z.*, pr.mrp_priority, coalesce(p.pic_number, z.material_id) AS material_category,
    CASE WHEN z.is_deleted OR z.is_final_issue OR z.remaining_quantity <= 0 THEN 0.0 ELSE z.remaining_quantity END AS corrected_remaining_quantity,
    coalesce(z.delivery_date, z.required_date) AS eff_date,
    coalesce(m.unrestricted, 0.0) AS total_stock
  FROM z
  LEFT JOIN n_prio pr USING (warehouse_id, material_id)
  LEFT JOIN (SELECT DISTINCT plant_id, warehouse_id, material_id, unrestricted FROM n_mb52) m USING (plant_id, warehouse_id, material_id)
  LEFT JOIN (SELECT DISTINCT * FROM n_picps) p USING (material_id))
SELECT concat(l.plant_id, l.warehouse_id) AS location_id, l.reservation_id, l.reservation_item_id, l.material_id,
  l.material_category, l.required_quantity, l.remaining_quantity, l.corrected_remaining_quantity,
  l.purchase_requisition, l.maintenance_order, l.is_deleted, l.is_final_issue, l.creation_date,
  l.eff_date AS delivery_date, l.mrp_priority,
  l.total_stock - sum(l.corrected_remaining_quantity) OVER (PARTITION BY l.plant_id, l.warehouse_id, l.material_id
      ORDER BY l.eff_date ASC NULLS FIRST, l.reservation_id ASC NULLS FIRST, l.reservation_item_id ASC NULLS FIRST, l.plant_id ASC NULLS FIRST, l.warehouse_id ASC NULLS FIRST, l.material_id ASC NULLS FIRST, l.required_quantity ASC NULLS FIRST, l.remaining_quantity ASC NULLS FIRST, l.purchase_requisition ASC NULLS FIRST, l.maintenance_order ASC NULLS FIRST, l.destination_cost_centre ASC NULLS FIRST, l.movement_type ASC NULLS FIRST, l.is_deleted ASC NULLS FIRST, l.is_final_issue ASC NULLS FIRST, l.required_date ASC NULLS FIRST, l.delivery_date ASC NULLS FIRST, l.creation_date ASC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS leftover_stock,
  l.total_stock,
  coalesce(c.total, 0.0) AS total_similar_stock,
  coalesce(c.total, 0.0) - sum(l.corrected_remaining_quantity) OVER (PARTITION BY l.plant_id, l.warehouse_id, l.material_category
      ORDER BY l.eff_date ASC NULLS FIRST, l.reservation_id ASC NULLS FIRST, l.reservation_item_id ASC NULLS FIRST, l.plant_id ASC NULLS FIRST, l.warehouse_id ASC NULLS FIRST, l.material_id ASC NULLS FIRST, l.required_quantity ASC NULLS FIRST, l.remaining_quantity ASC NULLS FIRST, l.purchase_requisition ASC NULLS FIRST, l.maintenance_order ASC NULLS FIRST, l.destination_cost_centre ASC NULLS FIRST, l.movement_type ASC NULLS FIRST, l.is_deleted ASC NULLS FIRST, l.is_final_issue ASC NULLS FIRST, l.required_date ASC NULLS FIRST, l.delivery_date ASC NULLS FIRST, l.creation_date ASC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS leftover_similar_stock
FROM lines l LEFT JOIN cat_stock c USING (plant_id, warehouse_id, material_category)
