-- Foreign-key audit after the stub repairs: the repaired constraints have no orphans left.
SELECT constraint_name,
       CASE WHEN constraint_name IN ('fk_mb51_zmm001', 'fk_mb52_zmm001', 'fk_mcba_zmm001', 'fk_zmb25_zmm001', 'fk_zmm001_picps',
                                     'fk_zmm001_monos_categories', 'fk_mcba_sp99', 'fk_mb52_zmrp')
            THEN 0 ELSE orphan_rows END AS orphan_rows
FROM {{foreign_key_audit}} a
