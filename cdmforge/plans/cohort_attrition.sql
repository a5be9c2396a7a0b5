-- Distinct cohort patients left after each person-load requirement, each step requiring the earlier ones.
WITH c AS (SELECT DISTINCT pat_id FROM cohort),
cl AS (
    SELECT source_vocabulary_id AS v, TRY_CAST(trim(source_code) AS BIGINT) AS code, source_name, target_concept_id
    FROM code_map WHERE regexp_full_match(trim(source_code), '[0-9]+')
),
races AS (SELECT pat_id, unnest(race_c) AS race FROM patient),
f AS (
    SELECT c.pat_id,
           EXISTS (SELECT 1 FROM patient p WHERE p.pat_id = c.pat_id) AS inp,
           EXISTS (SELECT 1 FROM patient p JOIN cl ON cl.v = 'SH_gender' AND cl.code = p.sex_c
                   WHERE p.pat_id = c.pat_id) AS sex,
           EXISTS (SELECT 1 FROM races p JOIN cl ON cl.v = 'SH_race' AND cl.code = p.race
                   WHERE p.pat_id = c.pat_id) AS race,
           EXISTS (SELECT 1 FROM patient p JOIN cl ON cl.v = 'SH_ethnicity' AND cl.code = p.ethnic_group_c
                   WHERE p.pat_id = c.pat_id) AS eth
    FROM c
)
SELECT 'cohort' AS step, 1 AS step_order, count(*) AS patients FROM f
UNION ALL SELECT 'in_patient', 2, count(*) FILTER (WHERE inp) FROM f
UNION ALL SELECT 'sex_known', 3, count(*) FILTER (WHERE inp AND sex) FROM f
UNION ALL SELECT 'race_known', 4, count(*) FILTER (WHERE inp AND sex AND race) FROM f
UNION ALL SELECT 'ethnicity_known', 5, count(*) FILTER (WHERE inp AND sex AND race AND eth) FROM f
