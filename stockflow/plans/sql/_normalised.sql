-- Common table expressions: normalised copies of the twelve tables, shared by the reference queries:
-- codes trimmed of trailing blanks and upper-cased, a null or empty
-- warehouse in the fact tables is the default store USTK.
n_mb52 AS (SELECT upper(rtrim(plant_id)) AS plant_id, coalesce(nullif(upper(rtrim(warehouse_id)), ''), 'USTK') AS warehouse_id, upper(rtrim(material_id)) AS material_id, unrestricted, blocked, in_transfer, in_transit FROM mb52),
n_mb51 AS (SELECT movement_id, upper(rtrim(plant_id)) AS plant_id, coalesce(nullif(upper(rtrim(warehouse_id)), ''), 'USTK') AS warehouse_id, upper(rtrim(material_id)) AS material_id, quantity, movement_type, entry_date, requisition_date, movement_value, reservation_id FROM mb51),
n_mcba AS (SELECT upper(rtrim(plant_id)) AS plant_id, upper(rtrim(material_id)) AS material_id, coalesce(nullif(upper(rtrim(warehouse_id)), ''), 'USTK') AS warehouse_id, mrp_type, month_of_stock, issued_quantity, received_quantity, stock_quantity, stock_value, received_value, issued_value FROM mcba),
n_zmb25 AS (SELECT upper(rtrim(plant_id)) AS plant_id, coalesce(nullif(upper(rtrim(warehouse_id)), ''), 'USTK') AS warehouse_id, reservation_id, reservation_item_id, upper(rtrim(material_id)) AS material_id, required_quantity, remaining_quantity, purchase_requisition, maintenance_order, destination_cost_centre, movement_type, is_deleted, is_final_issue, required_date, delivery_date, creation_date FROM zmb25),
n_zmrp AS (SELECT upper(rtrim(warehouse_id)) AS warehouse_id, mrp_priority, proposed_quantity, average_price, upper(rtrim(material_id)) AS material_id, mrp_type FROM zmrp),
n_sp99 AS (SELECT upper(rtrim(material_id)) AS material_id, quantity, unit, total_euro_value, currency, upper(rtrim(plant_id)) AS plant_id, month_of_stock FROM sp99),
n_zmm001 AS (SELECT upper(rtrim(material_id)) AS material_id, material_description, material_group, material_group_description, unit, material_type, created_date, last_change_date FROM zmm001),
n_picps AS (SELECT pic_number, upper(rtrim(material_id)) AS material_id FROM picps),
n_monos AS (SELECT upper(rtrim(material_id)) AS material_id, monos_category FROM monos_categories),
n_movement_types AS (SELECT * FROM movement_types),
n_zfi AS (SELECT * FROM zfi),
n_locations AS (SELECT upper(rtrim(plant_id)) AS plant_id, upper(rtrim(warehouse_id)) AS warehouse_id, warehouse_location, warehouse_name, plant_name, country_code, country, continent, upper(rtrim(currency)) AS currency, project FROM locations),
n_rates AS (SELECT DISTINCT l.plant_id, l.warehouse_id, z.exchange_rate FROM (SELECT DISTINCT plant_id, warehouse_id, currency FROM n_locations) l JOIN zfi z ON upper(rtrim(z.from_currency)) = l.currency),
n_prio AS (SELECT DISTINCT warehouse_id, material_id, mrp_priority FROM n_zmrp),
n_last AS (SELECT warehouse_id, material_id, max(entry_date) AS last_entry_date, count(*) AS real_movements FROM n_mb51 WHERE movement_type IS NOT NULL AND movement_type NOT IN ('561', '562', '565', '951', '952', '998', '999') GROUP BY warehouse_id, material_id),
n_price AS (SELECT DISTINCT plant_id, material_id, month_of_stock, quantity, total_euro_value, total_euro_value / nullif(quantity, 0) AS unit_price FROM (SELECT DISTINCT plant_id, material_id, month_of_stock, quantity, total_euro_value FROM n_sp99))
