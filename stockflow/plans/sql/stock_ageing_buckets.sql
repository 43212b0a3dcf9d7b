-- Positive stock per location and time since its last real movement.
WITH s AS (SELECT *, date_diff('day', last_movement, DATE '2021-12-31') AS days FROM {{stock_on_hand}} x WHERE unrestricted > 0)
SELECT location_id, CASE WHEN days <= 90 THEN '0-90' WHEN days <= 180 THEN '91-180' WHEN days <= 365 THEN '181-365' ELSE '>365' END AS age_bucket,
       count(*) AS stock_rows, sum(unrestricted) AS unrestricted
FROM s GROUP BY 1, 2
