-- Every diagnosis with every pair of its ICD-10 and ICD-9 codes; an empty list gives one NULL.
WITH a AS (
    SELECT dx_id, dx_name,
           unnest(CASE WHEN len(icd10_codes) = 0 THEN [NULL::VARCHAR] ELSE icd10_codes END) AS icd10_code,
           icd9_codes
    FROM diagnosis
)
SELECT DISTINCT dx_id, dx_name, icd10_code,
       unnest(CASE WHEN len(icd9_codes) = 0 THEN [NULL::VARCHAR] ELSE icd9_codes END) AS icd9_code
FROM a
