-- Nulls in required columns (a missing fact warehouse is the default store).
SELECT 'zfi' AS table_name, 'from_currency' AS column_name, count(*) AS null_rows FROM n_zfi WHERE from_currency IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'plant_id' AS column_name, count(*) AS null_rows FROM n_locations WHERE plant_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'warehouse_id' AS column_name, count(*) AS null_rows FROM n_locations WHERE warehouse_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'movement_types' AS table_name, 'movement_type' AS column_name, count(*) AS null_rows FROM n_movement_types WHERE movement_type IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'picps' AS table_name, 'pic_number' AS column_name, count(*) AS null_rows FROM n_picps WHERE pic_number IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'picps' AS table_name, 'material_id' AS column_name, count(*) AS null_rows FROM n_picps WHERE material_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'monos_categories' AS table_name, 'material_id' AS column_name, count(*) AS null_rows FROM n_monos WHERE material_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'monos_categories' AS table_name, 'monos_category' AS column_name, count(*) AS null_rows FROM n_monos WHERE monos_category IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'zmm001' AS table_name, 'material_id' AS column_name, count(*) AS null_rows FROM n_zmm001 WHERE material_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'zmm001' AS table_name, 'material_group' AS column_name, count(*) AS null_rows FROM n_zmm001 WHERE material_group IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'zmm001' AS table_name, 'material_type' AS column_name, count(*) AS null_rows FROM n_zmm001 WHERE material_type IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'zmm001' AS table_name, 'created_date' AS column_name, count(*) AS null_rows FROM n_zmm001 WHERE created_date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'zmm001' AS table_name, 'last_change_date' AS column_name, count(*) AS null_rows FROM n_zmm001 WHERE last_change_date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'sp99' AS table_name, 'material_id' AS column_name, count(*) AS null_rows FROM n_sp99 WHERE material_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'sp99' AS table_name, 'plant_id' AS column_name, count(*) AS null_rows FROM n_sp99 WHERE plant_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'sp99' AS table_name, 'month_of_stock' AS column_name, count(*) AS null_rows FROM n_sp99 WHERE month_of_stock IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'mb52' AS table_name, 'plant_id' AS column_name, count(*) AS null_rows FROM n_mb52 WHERE plant_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'mb52' AS table_name, 'warehouse_id' AS column_name, count(*) AS null_rows FROM n_mb52 WHERE warehouse_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'mb52' AS table_name, 'material_id' AS column_name, count(*) AS null_rows FROM n_mb52 WHERE material_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'mb51' AS table_name, 'movement_id' AS column_name, count(*) AS null_rows FROM n_mb51 WHERE movement_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'mb51' AS table_name, 'plant_id' AS column_name, count(*) AS null_rows FROM n_mb51 WHERE plant_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'mb51' AS table_name, 'material_id' AS column_name, count(*) AS null_rows FROM n_mb51 WHERE material_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'mb51' AS table_name, 'movement_value' AS column_name, count(*) AS null_rows FROM n_mb51 WHERE movement_value IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'mcba' AS table_name, 'plant_id' AS column_name, count(*) AS null_rows FROM n_mcba WHERE plant_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'mcba' AS table_name, 'material_id' AS column_name, count(*) AS null_rows FROM n_mcba WHERE material_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'mcba' AS table_name, 'warehouse_id' AS column_name, count(*) AS null_rows FROM n_mcba WHERE warehouse_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'mcba' AS table_name, 'month_of_stock' AS column_name, count(*) AS null_rows FROM n_mcba WHERE month_of_stock IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'zmrp' AS table_name, 'warehouse_id' AS column_name, count(*) AS null_rows FROM n_zmrp WHERE warehouse_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'zmrp' AS table_name, 'material_id' AS column_name, count(*) AS null_rows FROM n_zmrp WHERE material_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'zmb25' AS table_name, 'plant_id' AS column_name, count(*) AS null_rows FROM n_zmb25 WHERE plant_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'zmb25' AS table_name, 'reservation_id' AS column_name, count(*) AS null_rows FROM n_zmb25 WHERE reservation_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'zmb25' AS table_name, 'reservation_item_id' AS column_name, count(*) AS null_rows FROM n_zmb25 WHERE reservation_item_id IS NULL HAVING count(*) > 0
