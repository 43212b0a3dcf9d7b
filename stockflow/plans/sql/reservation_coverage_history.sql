-- Reservation coverage at each archived month end, against that month's stock history.
WITH stock AS (
  SELECT month_of_stock AS month_of_snapshot, plant_id, warehouse_id, material_id, sum(stock_quantity) AS total
  FROM (SELECT DISTINCT * FROM n_mcba) GROUP BY ALL),
groups AS (SELECT DISTINCT pic_number, material_id FROM n_picps),
pool AS (
  SELECT month_of_snapshot, plant_id, warehouse_id, coalesce(pic_number, material_id) AS material_category, sum(total) AS total
  FROM stock LEFT JOIN groups USING (material_id) GROUP BY ALL),
lines AS (
  SELECT h.month_of_snapshot, upper(rtrim(h.plant_id)) AS plant_id, coalesce(nullif(upper(rtrim(h.warehouse_id)), ''), 'USTK') AS warehouse_id,
    h.reservation_id, h.reservation_item_id, upper(rtrim(h.material_id)) AS material_id, coalesce(g.pic_number, upper(rtrim(h.material_id))) AS material_category,
    coalesce(h.delivery_date, h.required_date) AS delivery_date, h.required_quantity, h.remaining_quantity, h.is_deleted, h.is_final_issue, h.required_date, h.delivery_date AS given,
    CASE WHEN h.is_deleted OR h.is_final_issue OR h.remaining_quantity <= 0 THEN 0.0 ELSE h.remaining_quantity END AS corrected_remaining_quantity
  FROM zmb25_history h LEFT JOIN groups g ON g.material_id = upper(rtrim(h.material_id))),
covered AS (
  SELECT l.month_of_snapshot, concat(l.plant_id, l.warehouse_id) AS location_id, l.reservation_id, l.reservation_item_id, l.material_id, l.material_category,
    l.delivery_date, l.corrected_remaining_quantity, coalesce(s.total, 0.0) AS total_stock,
    coalesce(s.total, 0.0) - sum(l.corrected_remaining_quantity) OVER (PARTITION BY l.month_of_snapshot, l.plant_id, l.warehouse_id, l.material_id ORDER BY
      l.delivery_date NULLS FIRST, l.reservation_id, l.reservation_item_id, l.required_quantity NULLS FIRST, l.remaining_quantity NULLS FIRST, l.is_deleted NULLS FIRST, l.is_final_issue NULLS FIRST ROWS UNBOUNDED PRECEDING) AS leftover_stock,
    coalesce(p.total, 0.0) AS total_similar_stock,
    coalesce(p.total, 0.0) - sum(l.corrected_remaining_quantity) OVER (PARTITION BY l.month_of_snapshot, l.plant_id, l.warehouse_id, l.material_category ORDER BY
      l.delivery_date NULLS FIRST, l.reservation_id, l.reservation_item_id, l.material_id NULLS FIRST, l.required_quantity NULLS FIRST, l.remaining_quantity NULLS FIRST, l.is_deleted NULLS FIRST, l.is_final_issue NULLS FIRST ROWS UNBOUNDED PRECEDING) AS leftover_similar_stock
  FROM lines l LEFT JOIN stock s USING (month_of_snapshot, plant_id, warehouse_id, material_id) LEFT JOIN pool p USING (month_of_snapshot, plant_id, warehouse_id, material_category)),
short AS (
  SELECT *, CASE WHEN corrected_remaining_quantity > 0 AND leftover_stock < 0 THEN least(corrected_remaining_quantity, -leftover_stock) ELSE 0.0 END AS shortfall FROM covered)
SELECT s.*, b.shortfall AS previous_shortfall
FROM short s LEFT JOIN short b ON b.reservation_id = s.reservation_id AND b.reservation_item_id = s.reservation_item_id
  AND b.month_of_snapshot = strftime((s.month_of_snapshot || '-01')::DATE - INTERVAL 1 MONTH, '%Y-%m')
