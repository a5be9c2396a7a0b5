-- Ambulatory SNOMED-route conditions whose source concept is that of the era's ICD code.
WITH coh AS (
    SELECT DISTINCT participant_id, pat_id, TRY_CAST(rtrim(substr(participant_id, 2)) AS BIGINT) AS person_id
    FROM cohort
),
cl AS (
    SELECT source_vocabulary_id AS v, TRY_CAST(trim(source_code) AS BIGINT) AS code, source_name, target_concept_id
    FROM code_map WHERE regexp_full_match(trim(source_code), '[0-9]+')
),
prov AS (
    SELECT DISTINCT s.prov_id, TRY_CAST(trim(s.prov_id) AS BIGINT) AS provider_id
    FROM staff s
    JOIN cl g ON g.v = 'SH_gender' AND g.code = s.sex_c AND g.target_concept_id IS NOT NULL
    WHERE s.active_status_c = 1 AND regexp_full_match(trim(s.prov_id), '[0-9]+')
      AND s.npi IS NOT NULL AND s.login_department_id IS NOT NULL
),
xa AS (
    SELECT dx_id, dx_name,
           unnest(CASE WHEN coalesce(len(icd10_codes), 0) = 0 THEN [NULL::VARCHAR] ELSE icd10_codes END) AS icd10_code,
           icd9_codes
    FROM diagnosis
),
xw AS (
    SELECT DISTINCT dx_id, dx_name, icd10_code,
           unnest(CASE WHEN coalesce(len(icd9_codes), 0) = 0 THEN [NULL::VARCHAR] ELSE icd9_codes END) AS icd9_code
    FROM xa
),
isrc AS (
    SELECT concept_id, concept_code, replace(concept_name, '"', '') AS concept_name FROM concept
    WHERE vocabulary_id IN ('ICD9CM', 'ICD10CM') AND domain_id = 'Condition'
      AND coalesce(trim(invalid_reason), '') = ''
),
std AS (
    SELECT DISTINCT r.concept_id_1 AS source_concept_id, r.concept_id_2 AS standard_concept_id
    FROM concept_relationship r JOIN concept c ON c.concept_id = r.concept_id_2
    WHERE r.relationship_id = 'Maps to' AND c.standard_concept = 'S'
      AND coalesce(trim(c.invalid_reason), '') = '' AND c.domain_id = 'Condition'
),
me AS (SELECT dx_id, unnest(snomed_maps) AS m FROM diagnosis),
sx AS (
    SELECT DISTINCT xw.dx_id, xw.icd10_code, xw.icd9_code, replace(me.m.snomed_code, 'SNOMED#', '') AS snomed_code
    FROM xw JOIN me ON me.dx_id = xw.dx_id
    WHERE me.m.entity_ini = 'EDG' AND me.m.entity_item = 0.10
),
ssrc AS (
    SELECT concept_id, concept_code FROM concept
    WHERE vocabulary_id = 'SNOMED' AND domain_id = 'Condition' AND coalesce(trim(invalid_reason), '') = ''
),
rws AS (
    SELECT coh.person_id, e.contact_date AS d, ed.primary_dx_yn, e.visit_prov_id AS prov_src, e.visit_occurrence_id,
           sx.icd10_code, sx.icd9_code, sx.snomed_code
    FROM encounter_dx ed
    JOIN encounter e ON e.pat_enc_csn_id = ed.pat_enc_csn_id
    JOIN coh ON coh.pat_id = ed.pat_id
    JOIN sx ON sx.dx_id = ed.dx_id
    WHERE e.enc_type_c IS NOT NULL AND e.enc_type_c <> 3 AND e.visit_occurrence_id IS NOT NULL
)
SELECT DISTINCT
    r.person_id,
    sstd.standard_concept_id AS condition_concept_id,
    CAST(r.d AS DATE) AS condition_start_date,
    r.d AS condition_start_datetime,
    CAST(r.d AS DATE) AS condition_end_date,
    r.d AS condition_end_datetime,
    CASE WHEN r.primary_dx_yn = 'Y' THEN 44786627 ELSE 44786629 END AS condition_type_concept_id,
    CAST(NULL AS VARCHAR) AS stop_reason,
    p.provider_id,
    r.visit_occurrence_id,
    CASE WHEN r.d >= TIMESTAMP '2015-10-01' THEN left(s10.concept_code || ':' || s10.concept_name, 50) ELSE left(s9.concept_code || ':' || s9.concept_name, 50) END AS condition_source_value,
    CASE WHEN r.d >= TIMESTAMP '2015-10-01' THEN s10.concept_id ELSE s9.concept_id END AS condition_source_concept_id,
    'Final diagnosis' AS condition_status_source_value,
    4230359 AS condition_status_concept_id,
    'load_condition_snomed_amb' AS etl_module
FROM rws r
JOIN ssrc ss ON ss.concept_code = rtrim(r.snomed_code)
JOIN std sstd ON sstd.source_concept_id = ss.concept_id
JOIN isrc s9 ON s9.concept_code = rtrim(r.icd9_code)
JOIN std std9 ON std9.source_concept_id = s9.concept_id
JOIN isrc s10 ON s10.concept_code = rtrim(r.icd10_code)
JOIN std std10 ON std10.source_concept_id = s10.concept_id
LEFT JOIN prov p ON p.prov_id = r.prov_src
