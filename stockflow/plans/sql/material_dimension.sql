-- Material master with display labels.
SELECT material_id, concat(material_id, ' - ', material_description) AS material,
       concat(material_group, ' - ', material_group_description) AS material_group, unit, material_type
FROM n_zmm001
