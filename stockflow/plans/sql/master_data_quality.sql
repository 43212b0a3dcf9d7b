-- Master data gaps per material group.
SELECT m.material_group, count(*) AS materials,
       count(*) FILTER (WHERE m.material_group = '0000000' AND m.material_type = '0000') AS stub_rows,
       count(*) FILTER (WHERE m.material_description IS NULL) AS missing_description,
       count(*) FILTER (WHERE m.unit IS NULL) AS missing_unit,
       count(*) FILTER (WHERE m.material_id NOT IN (SELECT material_id FROM n_picps WHERE material_id IS NOT NULL) OR m.material_id IS NULL) AS without_similarity_group,
       count(*) FILTER (WHERE m.material_id NOT IN (SELECT material_id FROM n_monos WHERE material_id IS NOT NULL) OR m.material_id IS NULL) AS without_mono_category
FROM n_zmm001 m GROUP BY 1
