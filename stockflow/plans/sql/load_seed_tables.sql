-- Seed lookups: rows loaded and rejected (null key or over-wide text; different rows sharing a key).
WITH loc AS (SELECT DISTINCT * FROM n_locations),
loc_bad AS (SELECT * FROM loc WHERE plant_id IS NULL OR warehouse_id IS NULL OR length(rtrim(plant_id)) > 4 OR length(rtrim(warehouse_id)) > 4
  OR length(rtrim(warehouse_location)) > 30 OR length(rtrim(warehouse_name)) > 20 OR length(rtrim(plant_name)) > 20
  OR length(rtrim(country_code)) > 2 OR length(rtrim(country)) > 15 OR length(rtrim(continent)) > 15 OR length(rtrim(currency)) > 3 OR length(rtrim(project)) > 15),
loc_ok AS (SELECT * FROM loc EXCEPT ALL SELECT * FROM loc_bad),
loc_conf AS (SELECT * FROM loc_ok WHERE (plant_id, warehouse_id) IN (SELECT (plant_id, warehouse_id) FROM loc_ok GROUP BY ALL HAVING count(*) > 1)),
mt AS (SELECT DISTINCT * FROM movement_types),
mt_bad AS (SELECT * FROM mt WHERE movement_type IS NULL OR length(rtrim(movement_type)) > 3 OR length(rtrim(movement_type_group)) > 20),
mt_ok AS (SELECT * FROM mt EXCEPT ALL SELECT * FROM mt_bad),
mt_conf AS (SELECT * FROM mt_ok WHERE movement_type IN (SELECT movement_type FROM mt_ok GROUP BY ALL HAVING count(*) > 1))
SELECT 'locations' AS table_name, (SELECT count(*) FROM loc_ok) - (SELECT count(*) FROM loc_conf) AS rows_loaded,
       (SELECT count(*) FROM (SELECT * FROM n_locations WHERE (plant_id, warehouse_id, warehouse_location) IN (SELECT (plant_id, warehouse_id, warehouse_location) FROM loc_bad))) + (SELECT count(*) FROM loc_conf) AS rows_rejected
UNION ALL
SELECT 'movement_types', (SELECT count(*) FROM mt_ok) - (SELECT count(*) FROM mt_conf),
       (SELECT count(*) FROM mt_bad) + (SELECT count(*) FROM mt_conf)
