-- Open reservation workload per location and delivery month.
SELECT location_id, strftime(delivery_date, '%Y-%m') AS delivery_month, count(*) AS lines,
       count(*) FILTER (WHERE corrected_remaining_quantity > 0) AS open_lines,
       sum(corrected_remaining_quantity) FILTER (WHERE corrected_remaining_quantity > 0) AS open_quantity,
       count(*) FILTER (WHERE corrected_remaining_quantity > 0 AND leftover_stock < 0) AS short_lines,
       count(*) FILTER (WHERE corrected_remaining_quantity > 0 AND leftover_similar_stock < 0) AS short_after_similar
FROM {{_coverage}} c GROUP BY 1, 2
