-- Month-over-month change of stock value per location, split into quantity and price effects.
WITH h AS (SELECT plant_id, warehouse_id, material_id, location_id, month_of_stock, stock_quantity, stock_value_euro
           FROM {{_history}} x WHERE stock_quantity <> 0 AND stock_value_euro IS NOT NULL),
p AS (SELECT c.location_id, c.month_of_stock, c.stock_quantity AS q1, c.stock_value_euro AS v1, o.stock_quantity AS q0, o.stock_value_euro AS v0
      FROM h c JOIN h o ON o.plant_id = c.plant_id AND o.warehouse_id = c.warehouse_id AND o.material_id = c.material_id
       AND strftime(CAST(o.month_of_stock || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = c.month_of_stock)
SELECT location_id, month_of_stock, count(*) AS materials, sum(v1 - v0) AS value_change_euro,
       sum((q1 - q0) * (v0 / q0)) AS quantity_effect_euro, sum(q1 * (v1 / q1 - v0 / q0)) AS price_effect_euro
FROM p GROUP BY 1, 2
