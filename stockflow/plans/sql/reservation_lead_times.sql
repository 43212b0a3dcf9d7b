-- Lead time from creation to delivery per location: count, mean, nearest-rank median and 90th percentile.
WITH l AS (SELECT concat(plant_id, warehouse_id) AS location_id, date_diff('day', creation_date, coalesce(delivery_date, required_date)) AS days
           FROM (SELECT DISTINCT * FROM n_zmb25)),
k AS (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY days) AS pos, count(*) OVER (PARTITION BY location_id) AS n FROM l WHERE days IS NOT NULL)
SELECT location_id, max(n) AS lines, avg(days) AS mean_days,
       CAST(max(days) FILTER (WHERE pos = (n + 1) // 2) AS INTEGER) AS median_days,
       CAST(max(days) FILTER (WHERE pos = (9 * n + 9) // 10) AS INTEGER) AS p90_days
FROM k GROUP BY 1
