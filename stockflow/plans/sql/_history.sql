-- Monthly stock history rows with location, euro values and plant price (shared by reports).
SELECT c.*, concat(c.plant_id, c.warehouse_id) AS location_id, c.stock_value * r.exchange_rate AS stock_value_euro,
       c.issued_value * r.exchange_rate AS issued_value_euro, c.stock_quantity * sp.unit_price AS stock_sp_value_euro
FROM (SELECT DISTINCT * FROM n_mcba) c LEFT JOIN n_prio p USING (warehouse_id, material_id) LEFT JOIN n_rates r USING (plant_id, warehouse_id)
LEFT JOIN n_price sp USING (plant_id, material_id, month_of_stock)
