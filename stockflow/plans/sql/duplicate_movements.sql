-- Movements equal as stored in every column but movement_id.
SELECT min(movement_id) AS first_movement_id, count(*) AS copies, material_id, entry_date, quantity, movement_value
FROM mb51
GROUP BY plant_id, warehouse_id, material_id, quantity, movement_type, entry_date, requisition_date, movement_value, reservation_id
HAVING count(*) >= 2
