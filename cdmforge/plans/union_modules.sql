-- The rows of the four condition modules in one table, repeats across modules kept.
SELECT * FROM ({{load_condition_icd_amb}})
UNION ALL
SELECT * FROM ({{load_condition_icd_hsp}})
UNION ALL
SELECT * FROM ({{load_condition_snomed_amb}})
UNION ALL
SELECT * FROM ({{load_condition_snomed_hsp}})
