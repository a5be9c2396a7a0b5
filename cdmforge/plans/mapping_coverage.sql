-- Per local vocabulary: distinct codes in use, codes with a code-list entry, codes with a target concept.
WITH cl AS (
    SELECT source_vocabulary_id AS v, TRY_CAST(trim(source_code) AS BIGINT) AS code, source_name, target_concept_id
    FROM code_map WHERE regexp_full_match(trim(source_code), '[0-9]+')
),
used AS (
    SELECT 'SH_gender' AS v, sex_c AS code FROM patient
    UNION SELECT 'SH_gender', sex_c FROM staff
    UNION SELECT 'SH_race', unnest(race_c) FROM patient
    UNION SELECT 'SH_ethnicity', ethnic_group_c FROM patient
    UNION SELECT 'SH_specialty', specialty_c FROM staff
    UNION SELECT 'SH_visit', adt_pat_class_c FROM encounter
    UNION SELECT 'SH_admit', admit_source_c FROM encounter
    UNION SELECT 'SH_discharge', disch_disp_c FROM encounter
    UNION SELECT 'SH_specimen', specimen_type_c FROM lab_specimen
    UNION SELECT 'SH_anatomic_site', spec_source_c FROM lab_specimen
),
u AS (SELECT DISTINCT v, code FROM used WHERE code IS NOT NULL)
SELECT u.v AS vocabulary, count(*) AS codes_used,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cl WHERE cl.v = u.v AND cl.code = u.code)) AS codes_matched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cl WHERE cl.v = u.v AND cl.code = u.code
                                      AND cl.target_concept_id IS NOT NULL)) AS codes_mapped
FROM u GROUP BY u.v
