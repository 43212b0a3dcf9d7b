-- Planning priority per location, the plant found from the warehouse.
SELECT concat(l.plant_id, z.warehouse_id) AS location_id, z.material_id, z.mrp_priority
FROM n_zmrp z LEFT JOIN (SELECT * FROM n_locations WHERE warehouse_id <> 'USTK') l USING (warehouse_id)
