-- Receipts that today's stock came from, newest first; stock older than all receipts has no movement.
WITH positions AS (
  SELECT plant_id, warehouse_id, material_id, sum(unrestricted) AS stock FROM n_mb52 GROUP BY ALL HAVING sum(unrestricted) > 0),
receipts AS (
  SELECT m.*, m.movement_value * r.exchange_rate AS value, p.stock,
    coalesce(sum(m.quantity::DECIMAL(38, 6)) OVER (PARTITION BY m.plant_id, m.warehouse_id, m.material_id
      ORDER BY m.entry_date DESC, m.movement_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later
  FROM n_mb51 m JOIN positions p USING (plant_id, warehouse_id, material_id) LEFT JOIN n_rates r USING (plant_id, warehouse_id)
  WHERE m.quantity > 0 AND m.entry_date IS NOT NULL AND m.movement_type IS NOT NULL
    AND m.movement_type NOT IN ('561', '562', '565', '951', '952', '998', '999')),
layers AS (SELECT *, least(quantity::DECIMAL(38, 6), stock::DECIMAL(38, 6) - later)::DOUBLE AS layer FROM receipts),
received AS (SELECT plant_id, warehouse_id, material_id, sum(quantity::DECIMAL(38, 6)) AS total FROM receipts GROUP BY ALL)
SELECT concat(plant_id, warehouse_id) AS location_id, material_id, movement_id, entry_date AS receipt_date, layer AS layer_quantity, value * layer / quantity AS value_euro
FROM layers WHERE layer > 0
UNION ALL
SELECT concat(plant_id, warehouse_id), material_id, NULL, NULL, (stock::DECIMAL(38, 6) - coalesce(total, 0))::DOUBLE, NULL
FROM positions LEFT JOIN received USING (plant_id, warehouse_id, material_id)
WHERE stock::DECIMAL(38, 6) > coalesce(total, 0)
