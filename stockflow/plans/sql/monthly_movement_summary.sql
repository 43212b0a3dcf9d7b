-- Movement counts, quantities and euro values per location, month and type.
SELECT concat(m.plant_id, m.warehouse_id) AS location_id, strftime(m.entry_date, '%Y-%m') AS month, m.movement_type,
       count(*) AS movements, sum(m.quantity) AS quantity, sum(m.movement_value * r.exchange_rate) AS value_euro
FROM n_mb51 m LEFT JOIN n_rates r USING (plant_id, warehouse_id)
GROUP BY 1, 2, 3
