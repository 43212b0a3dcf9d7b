-- Open demand against similar-material stock per location and category.
WITH g AS (SELECT location_id, material_category, count(*) AS open_lines, sum(corrected_remaining_quantity) AS open_quantity,
                  max(total_similar_stock) AS total_similar_stock
           FROM {{_coverage}} c WHERE corrected_remaining_quantity > 0 GROUP BY 1, 2)
SELECT *, greatest(0.0, open_quantity - total_similar_stock) AS uncovered_quantity FROM g
