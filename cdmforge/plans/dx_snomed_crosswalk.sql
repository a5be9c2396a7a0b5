-- ICD crosswalk times each external map entry with entity EDG and item 0.10, prefix removed.
WITH a AS (
    SELECT dx_id, dx_name,
           unnest(CASE WHEN len(icd10_codes) = 0 THEN [NULL::VARCHAR] ELSE icd10_codes END) AS icd10_code,
           icd9_codes
    FROM diagnosis
),
xw AS (
    SELECT DISTINCT dx_id, dx_name, icd10_code,
           unnest(CASE WHEN len(icd9_codes) = 0 THEN [NULL::VARCHAR] ELSE icd9_codes END) AS icd9_code
    FROM a
),
m AS (SELECT dx_id, unnest(snomed_maps) AS e FROM diagnosis),
s AS (
    SELECT dx_id, replace(e.snomed_code, 'SNOMED#', '') AS snomed_code, e.snomed_name AS snomed_name
    FROM m
    WHERE e.entity_ini = 'EDG' AND e.entity_item = 0.10
)
SELECT DISTINCT xw.dx_id, xw.dx_name, xw.icd10_code, xw.icd9_code, s.snomed_code, s.snomed_name
FROM xw JOIN s ON s.dx_id = xw.dx_id
