-- Open lines that own stock cannot cover, and whether similar stock could.
SELECT location_id, reservation_id, reservation_item_id, material_id, material_category, delivery_date, corrected_remaining_quantity,
       leftover_stock, leftover_similar_stock, least(corrected_remaining_quantity, -leftover_stock) AS shortfall,
       leftover_similar_stock >= 0 AS covered_by_similar
FROM {{_coverage}} c WHERE corrected_remaining_quantity > 0 AND leftover_stock < 0
