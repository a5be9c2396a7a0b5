-- The code in force on each diagnosis row's date: ICD-10 from 2015-10-01, else (and for NULL) ICD-9.
WITH xa AS (
    SELECT dx_id, dx_name,
           unnest(CASE WHEN coalesce(len(icd10_codes), 0) = 0 THEN [NULL::VARCHAR] ELSE icd10_codes END) AS icd10_code,
           icd9_codes
    FROM diagnosis
),
xw AS (
    SELECT DISTINCT dx_id, dx_name, icd10_code,
           unnest(CASE WHEN coalesce(len(icd9_codes), 0) = 0 THEN [NULL::VARCHAR] ELSE icd9_codes END) AS icd9_code
    FROM xa
)
SELECT d.pat_enc_csn_id, d.dx_id, d.contact_date,
       CASE WHEN d.contact_date >= TIMESTAMP '2015-10-01' THEN 'ICD10' ELSE 'ICD9' END AS era,
       CASE WHEN d.contact_date >= TIMESTAMP '2015-10-01' THEN xw.icd10_code ELSE xw.icd9_code END AS era_code
FROM encounter_dx d JOIN xw ON xw.dx_id = d.dx_id
