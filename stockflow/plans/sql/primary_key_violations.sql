-- Declared primary keys held by more than one row.
SELECT 'zfi' AS table_name, coalesce(CAST(from_currency AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_zfi GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'locations' AS table_name, coalesce(CAST(plant_id AS VARCHAR), '') || '|' || coalesce(CAST(warehouse_id AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_locations GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'movement_types' AS table_name, coalesce(CAST(movement_type AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_movement_types GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'picps' AS table_name, coalesce(CAST(material_id AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_picps GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'monos_categories' AS table_name, coalesce(CAST(material_id AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_monos GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'zmm001' AS table_name, coalesce(CAST(material_id AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_zmm001 GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'sp99' AS table_name, coalesce(CAST(plant_id AS VARCHAR), '') || '|' || coalesce(CAST(material_id AS VARCHAR), '') || '|' || coalesce(CAST(month_of_stock AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_sp99 GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'mb52' AS table_name, coalesce(CAST(plant_id AS VARCHAR), '') || '|' || coalesce(CAST(warehouse_id AS VARCHAR), '') || '|' || coalesce(CAST(material_id AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_mb52 GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'mb51' AS table_name, coalesce(CAST(movement_id AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_mb51 GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'mcba' AS table_name, coalesce(CAST(plant_id AS VARCHAR), '') || '|' || coalesce(CAST(material_id AS VARCHAR), '') || '|' || coalesce(CAST(warehouse_id AS VARCHAR), '') || '|' || coalesce(CAST(month_of_stock AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_mcba GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'zmrp' AS table_name, coalesce(CAST(warehouse_id AS VARCHAR), '') || '|' || coalesce(CAST(material_id AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_zmrp GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'zmb25' AS table_name, coalesce(CAST(reservation_id AS VARCHAR), '') || '|' || coalesce(CAST(reservation_item_id AS VARCHAR), '') AS key_value, count(*) AS rows FROM n_zmb25 GROUP BY 2 HAVING count(*) > 1
