-- Latest-month positive stock rows with plant, warehouse and euro values (shared by reports).
SELECT c.plant_id, c.warehouse_id, c.material_id, c.stock_value * r.exchange_rate AS stock_value_euro, c.stock_quantity * sp.unit_price AS stock_sp_value_euro
FROM (SELECT DISTINCT * FROM n_mcba WHERE month_of_stock = (SELECT max(month_of_stock) FROM mcba) AND stock_quantity > 0) c
LEFT JOIN n_prio p USING (warehouse_id, material_id) LEFT JOIN n_price sp USING (plant_id, material_id, month_of_stock)
LEFT JOIN n_rates r USING (plant_id, warehouse_id)
