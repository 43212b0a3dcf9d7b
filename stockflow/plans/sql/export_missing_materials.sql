-- Missing materials worth re-extracting (first character F, 4 or 6), nulls excluded.
SELECT DISTINCT material_id FROM {{missing_materials}} m
WHERE material_id IS NOT NULL AND left(material_id, 1) IN ('F', '4', '6')
