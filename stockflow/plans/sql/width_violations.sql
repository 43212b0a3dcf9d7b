-- Values longer than the declared width, trailing blanks not counted.
SELECT 'zfi' AS table_name, 'from_currency' AS column_name, count(*) AS rows FROM zfi WHERE length(rtrim(from_currency)) > 3 HAVING count(*) > 0
UNION ALL
SELECT 'zfi' AS table_name, 'to_currency' AS column_name, count(*) AS rows FROM zfi WHERE length(rtrim(to_currency)) > 3 HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'plant_id' AS column_name, count(*) AS rows FROM locations WHERE length(rtrim(plant_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'warehouse_id' AS column_name, count(*) AS rows FROM locations WHERE length(rtrim(warehouse_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'warehouse_location' AS column_name, count(*) AS rows FROM locations WHERE length(rtrim(warehouse_location)) > 30 HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'warehouse_name' AS column_name, count(*) AS rows FROM locations WHERE length(rtrim(warehouse_name)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'plant_name' AS column_name, count(*) AS rows FROM locations WHERE length(rtrim(plant_name)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'country_code' AS column_name, count(*) AS rows FROM locations WHERE length(rtrim(country_code)) > 2 HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'country' AS column_name, count(*) AS rows FROM locations WHERE length(rtrim(country)) > 15 HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'continent' AS column_name, count(*) AS rows FROM locations WHERE length(rtrim(continent)) > 15 HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'currency' AS column_name, count(*) AS rows FROM locations WHERE length(rtrim(currency)) > 3 HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS table_name, 'project' AS column_name, count(*) AS rows FROM locations WHERE length(rtrim(project)) > 15 HAVING count(*) > 0
UNION ALL
SELECT 'movement_types' AS table_name, 'movement_type' AS column_name, count(*) AS rows FROM movement_types WHERE length(rtrim(movement_type)) > 3 HAVING count(*) > 0
UNION ALL
SELECT 'movement_types' AS table_name, 'movement_type_group' AS column_name, count(*) AS rows FROM movement_types WHERE length(rtrim(movement_type_group)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'picps' AS table_name, 'pic_number' AS column_name, count(*) AS rows FROM picps WHERE length(rtrim(pic_number)) > 40 HAVING count(*) > 0
UNION ALL
SELECT 'picps' AS table_name, 'material_id' AS column_name, count(*) AS rows FROM picps WHERE length(rtrim(material_id)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'monos_categories' AS table_name, 'material_id' AS column_name, count(*) AS rows FROM monos_categories WHERE length(rtrim(material_id)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'monos_categories' AS table_name, 'monos_category' AS column_name, count(*) AS rows FROM monos_categories WHERE length(rtrim(monos_category)) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'zmm001' AS table_name, 'material_id' AS column_name, count(*) AS rows FROM zmm001 WHERE length(rtrim(material_id)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'zmm001' AS table_name, 'material_group' AS column_name, count(*) AS rows FROM zmm001 WHERE length(rtrim(material_group)) > 15 HAVING count(*) > 0
UNION ALL
SELECT 'zmm001' AS table_name, 'unit' AS column_name, count(*) AS rows FROM zmm001 WHERE length(rtrim(unit)) > 10 HAVING count(*) > 0
UNION ALL
SELECT 'zmm001' AS table_name, 'material_type' AS column_name, count(*) AS rows FROM zmm001 WHERE length(rtrim(material_type)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'sp99' AS table_name, 'material_id' AS column_name, count(*) AS rows FROM sp99 WHERE length(rtrim(material_id)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'sp99' AS table_name, 'unit' AS column_name, count(*) AS rows FROM sp99 WHERE length(rtrim(unit)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'sp99' AS table_name, 'currency' AS column_name, count(*) AS rows FROM sp99 WHERE length(rtrim(currency)) > 3 HAVING count(*) > 0
UNION ALL
SELECT 'sp99' AS table_name, 'plant_id' AS column_name, count(*) AS rows FROM sp99 WHERE length(rtrim(plant_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'sp99' AS table_name, 'month_of_stock' AS column_name, count(*) AS rows FROM sp99 WHERE length(rtrim(month_of_stock)) > 7 HAVING count(*) > 0
UNION ALL
SELECT 'mb52' AS table_name, 'plant_id' AS column_name, count(*) AS rows FROM mb52 WHERE length(rtrim(plant_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'mb52' AS table_name, 'warehouse_id' AS column_name, count(*) AS rows FROM mb52 WHERE length(rtrim(warehouse_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'mb52' AS table_name, 'material_id' AS column_name, count(*) AS rows FROM mb52 WHERE length(rtrim(material_id)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'mb51' AS table_name, 'plant_id' AS column_name, count(*) AS rows FROM mb51 WHERE length(rtrim(plant_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'mb51' AS table_name, 'warehouse_id' AS column_name, count(*) AS rows FROM mb51 WHERE length(rtrim(warehouse_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'mb51' AS table_name, 'material_id' AS column_name, count(*) AS rows FROM mb51 WHERE length(rtrim(material_id)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'mb51' AS table_name, 'movement_type' AS column_name, count(*) AS rows FROM mb51 WHERE length(rtrim(movement_type)) > 3 HAVING count(*) > 0
UNION ALL
SELECT 'mb51' AS table_name, 'reservation_id' AS column_name, count(*) AS rows FROM mb51 WHERE length(rtrim(reservation_id)) > 15 HAVING count(*) > 0
UNION ALL
SELECT 'mcba' AS table_name, 'plant_id' AS column_name, count(*) AS rows FROM mcba WHERE length(rtrim(plant_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'mcba' AS table_name, 'material_id' AS column_name, count(*) AS rows FROM mcba WHERE length(rtrim(material_id)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'mcba' AS table_name, 'warehouse_id' AS column_name, count(*) AS rows FROM mcba WHERE length(rtrim(warehouse_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'mcba' AS table_name, 'mrp_type' AS column_name, count(*) AS rows FROM mcba WHERE length(rtrim(mrp_type)) > 2 HAVING count(*) > 0
UNION ALL
SELECT 'mcba' AS table_name, 'month_of_stock' AS column_name, count(*) AS rows FROM mcba WHERE length(rtrim(month_of_stock)) > 7 HAVING count(*) > 0
UNION ALL
SELECT 'zmrp' AS table_name, 'warehouse_id' AS column_name, count(*) AS rows FROM zmrp WHERE length(rtrim(warehouse_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'zmrp' AS table_name, 'mrp_priority' AS column_name, count(*) AS rows FROM zmrp WHERE length(rtrim(mrp_priority)) > 6 HAVING count(*) > 0
UNION ALL
SELECT 'zmrp' AS table_name, 'material_id' AS column_name, count(*) AS rows FROM zmrp WHERE length(rtrim(material_id)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'zmrp' AS table_name, 'mrp_type' AS column_name, count(*) AS rows FROM zmrp WHERE length(rtrim(mrp_type)) > 2 HAVING count(*) > 0
UNION ALL
SELECT 'zmb25' AS table_name, 'plant_id' AS column_name, count(*) AS rows FROM zmb25 WHERE length(rtrim(plant_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'zmb25' AS table_name, 'warehouse_id' AS column_name, count(*) AS rows FROM zmb25 WHERE length(rtrim(warehouse_id)) > 4 HAVING count(*) > 0
UNION ALL
SELECT 'zmb25' AS table_name, 'reservation_id' AS column_name, count(*) AS rows FROM zmb25 WHERE length(rtrim(reservation_id)) > 10 HAVING count(*) > 0
UNION ALL
SELECT 'zmb25' AS table_name, 'material_id' AS column_name, count(*) AS rows FROM zmb25 WHERE length(rtrim(material_id)) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'zmb25' AS table_name, 'purchase_requisition' AS column_name, count(*) AS rows FROM zmb25 WHERE length(rtrim(purchase_requisition)) > 15 HAVING count(*) > 0
UNION ALL
SELECT 'zmb25' AS table_name, 'maintenance_order' AS column_name, count(*) AS rows FROM zmb25 WHERE length(rtrim(maintenance_order)) > 15 HAVING count(*) > 0
UNION ALL
SELECT 'zmb25' AS table_name, 'destination_cost_centre' AS column_name, count(*) AS rows FROM zmb25 WHERE length(rtrim(destination_cost_centre)) > 10 HAVING count(*) > 0
UNION ALL
SELECT 'zmb25' AS table_name, 'movement_type' AS column_name, count(*) AS rows FROM zmb25 WHERE length(rtrim(movement_type)) > 3 HAVING count(*) > 0
