-- Persons the person load writes more than once, with the count and whether race is the cause.
WITH p AS (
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
pt AS (SELECT p.*, unnest(p.race_c) AS race FROM patient p)
SELECT DISTINCT
    coh.person_id,
    coalesce(g.target_concept_id, 0) AS gender_concept_id,
    year(pt.birth_date) AS year_of_birth,
    month(pt.birth_date) AS month_of_birth,
    day(pt.birth_date) AS day_of_birth,
    pt.birth_date AS birth_datetime,
    coalesce(r.target_concept_id, 0) AS race_concept_id,
    coalesce(e.target_concept_id, 0) AS ethnicity_concept_id,
    left(coalesce(pt.add_line_1, '') || coalesce(pt.add_line_2, '') || coalesce(pt.city, '')
         || coalesce(left(pt.state_abbr, 2), '') || coalesce(pt.zip, '') || coalesce(pt.county_c, ''), 50)
        AS location_source_value,
    pv.provider_id,
    pt.cur_prim_loc_id AS care_site_id,
    coh.participant_id AS person_source_value,
    CASE WHEN length(CAST(pt.sex_c AS VARCHAR)) >= 2 THEN '*' ELSE CAST(pt.sex_c AS VARCHAR) END
        || ':' || g.source_name AS gender_source_value,
    0 AS gender_source_concept_id,
    CASE WHEN length(CAST(pt.race AS VARCHAR)) >= 2 THEN '*' ELSE CAST(pt.race AS VARCHAR) END
        || ':' || r.source_name AS race_source_value,
    0 AS race_source_concept_id,
    CASE WHEN length(CAST(pt.ethnic_group_c AS VARCHAR)) >= 2 THEN '*' ELSE CAST(pt.ethnic_group_c AS VARCHAR) END
        || ':' || e.source_name AS ethnicity_source_value,
    0 AS ethnicity_source_concept_id
FROM coh
JOIN pt ON pt.pat_id = coh.pat_id
JOIN cl g ON g.v = 'SH_gender' AND g.code = pt.sex_c
JOIN cl r ON r.v = 'SH_race' AND r.code = pt.race
JOIN cl e ON e.v = 'SH_ethnicity' AND e.code = pt.ethnic_group_c
LEFT JOIN prov pv ON pv.prov_id = pt.cur_pcp_prov_id
)
SELECT person_id, count(*) AS rows,
       CASE WHEN count(DISTINCT (race_concept_id, race_source_value)) > 1 THEN 'race' ELSE 'mapping' END AS reason
FROM p GROUP BY person_id HAVING count(*) >= 2
