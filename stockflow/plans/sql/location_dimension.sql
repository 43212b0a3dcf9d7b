-- Location dimension with display labels.
SELECT concat(plant_id, warehouse_id) AS location_id, concat(plant_id, ' - ', plant_name) AS plant,
       concat(warehouse_id, ' - ', warehouse_name) AS warehouse, country, project
FROM n_locations
