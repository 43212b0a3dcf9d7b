-- Materials classed A, B or C by cumulative share of consumption value.
WITH v AS (SELECT material_id, sum(consumed_value_euro) AS consumption_value_euro FROM {{material_consumption_monthly}} m GROUP BY 1 HAVING sum(consumed_value_euro) > 0),
s AS (SELECT *, sum(consumption_value_euro) OVER (ORDER BY consumption_value_euro DESC, material_id ASC NULLS FIRST ROWS UNBOUNDED PRECEDING) / sum(consumption_value_euro) OVER () AS cumulative_share,
             row_number() OVER (ORDER BY consumption_value_euro DESC, material_id ASC NULLS FIRST) AS pos FROM v)
SELECT material_id, consumption_value_euro, cumulative_share,
       CASE WHEN pos = 1 OR cumulative_share <= 0.8 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM s
