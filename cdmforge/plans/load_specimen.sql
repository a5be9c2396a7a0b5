-- Specimen table: specimens of persons the person load keeps, with a known site and a time.
WITH coh AS (
    SELECT DISTINCT participant_id, pat_id, TRY_CAST(rtrim(substr(participant_id, 2)) AS BIGINT) AS person_id
    FROM cohort
),
cl AS (
    SELECT source_vocabulary_id AS v, TRY_CAST(trim(source_code) AS BIGINT) AS code, source_name, target_concept_id
    FROM code_map WHERE regexp_full_match(trim(source_code), '[0-9]+')
),
pt AS (SELECT p.*, unnest(p.race_c) AS race FROM patient p),
kept AS (
    SELECT DISTINCT coh.pat_id, coh.person_id
    FROM coh
    JOIN pt ON pt.pat_id = coh.pat_id
    JOIN cl g ON g.v = 'SH_gender' AND g.code = pt.sex_c
    JOIN cl r ON r.v = 'SH_race' AND r.code = pt.race
    JOIN cl e ON e.v = 'SH_ethnicity' AND e.code = pt.ethnic_group_c
)
SELECT DISTINCT
    k.person_id,
    coalesce(sp.target_concept_id, 0) AS specimen_concept_id,
    32817 AS specimen_type_concept_id,
    CAST(coalesce(ls.spec_dtm_collected, ls.spec_dtm_received) AS DATE) AS specimen_date,
    coalesce(ls.spec_dtm_collected, ls.spec_dtm_received) AS specimen_datetime,
    ls.specimen_size AS quantity,
    0 AS unit_concept_id,
    coalesce(site.target_concept_id, 0) AS anatomic_site_concept_id,
    0 AS disease_status_concept_id,
    CAST(ls.specimen_type_c AS VARCHAR) AS specimen_source_id,
    sp.source_name AS specimen_source_value,
    CAST(NULL AS VARCHAR) AS unit_source_value,
    site.source_name AS anatomic_site_source_value,
    CAST(NULL AS VARCHAR) AS disease_status_source_value,
    'load_specimen' AS etl_module
FROM lab_specimen ls
JOIN kept k ON k.pat_id = ls.spec_ept_pat_id
JOIN cl site ON site.v = 'SH_anatomic_site' AND site.code = ls.spec_source_c
LEFT JOIN cl sp ON sp.v = 'SH_specimen' AND sp.code = ls.specimen_type_c
WHERE coalesce(ls.spec_dtm_collected, ls.spec_dtm_received) IS NOT NULL
