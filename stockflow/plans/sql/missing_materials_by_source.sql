-- Per missing material, the fact tables that use it and how often.
WITH used AS (
  SELECT material_id, 'mb51' AS source_table FROM n_mb51 UNION ALL SELECT material_id, 'mb52' FROM n_mb52
  UNION ALL SELECT material_id, 'zmb25' FROM n_zmb25 UNION ALL SELECT material_id, 'mcba' FROM n_mcba
  UNION ALL SELECT material_id, 'zmrp' FROM n_zmrp)
SELECT material_id, source_table, count(*) AS rows, left(material_id, 1) IN ('F', '4', '6') AS exportable
FROM used WHERE material_id IS NOT NULL AND material_id NOT IN (SELECT material_id FROM n_zmm001 WHERE material_id IS NOT NULL)
GROUP BY material_id, source_table
