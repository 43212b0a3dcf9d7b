-- Current positive stock value per location currency, with its share of all euro value.
WITH c AS (
  SELECT c.*, c.stock_value * r.exchange_rate AS stock_value_euro, l.currency
  FROM (SELECT DISTINCT * FROM n_mcba WHERE month_of_stock = (SELECT max(month_of_stock) FROM mcba) AND stock_quantity > 0) c
  LEFT JOIN n_prio p USING (warehouse_id, material_id) LEFT JOIN n_price sp USING (plant_id, material_id, month_of_stock)
  LEFT JOIN n_rates r USING (plant_id, warehouse_id)
  LEFT JOIN (SELECT DISTINCT plant_id, warehouse_id, currency FROM n_locations) l USING (plant_id, warehouse_id))
SELECT currency, count(*) AS rows, sum(stock_value) AS stock_value_local, sum(stock_value_euro) AS stock_value_euro,
       sum(stock_value_euro) / (SELECT sum(stock_value_euro) FROM c) AS share_of_euro_value
FROM c GROUP BY 1
