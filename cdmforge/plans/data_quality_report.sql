-- Every loaded fact against its person's birth, death and observation period, and its concept against the vocabulary.
WITH facts AS (
    SELECT 'load_visit_detail' AS etl_module, person_id, visit_detail_concept_id AS concept, visit_detail_start_datetime AS s, visit_detail_end_datetime AS e, true AS has_end FROM ({{load_visit_detail}})
    UNION ALL
    SELECT 'load_condition_icd_amb' AS etl_module, person_id, condition_concept_id AS concept, condition_start_datetime AS s, condition_end_datetime AS e, true AS has_end FROM ({{load_condition_icd_amb}})
    UNION ALL
    SELECT 'load_condition_icd_hsp' AS etl_module, person_id, condition_concept_id AS concept, condition_start_datetime AS s, condition_end_datetime AS e, true AS has_end FROM ({{load_condition_icd_hsp}})
    UNION ALL
    SELECT 'load_condition_snomed_amb' AS etl_module, person_id, condition_concept_id AS concept, condition_start_datetime AS s, condition_end_datetime AS e, true AS has_end FROM ({{load_condition_snomed_amb}})
    UNION ALL
    SELECT 'load_condition_snomed_hsp' AS etl_module, person_id, condition_concept_id AS concept, condition_start_datetime AS s, condition_end_datetime AS e, true AS has_end FROM ({{load_condition_snomed_hsp}})
    UNION ALL
    SELECT 'load_observation_amb' AS etl_module, person_id, observation_concept_id AS concept, observation_datetime AS s, NULL AS e, false AS has_end FROM ({{load_observation_amb}})
    UNION ALL
    SELECT 'load_observation_hsp' AS etl_module, person_id, observation_concept_id AS concept, observation_datetime AS s, NULL AS e, false AS has_end FROM ({{load_observation_hsp}})
    UNION ALL
    SELECT 'load_specimen' AS etl_module, person_id, specimen_concept_id AS concept, specimen_datetime AS s, NULL AS e, false AS has_end FROM ({{load_specimen}})
),
joined AS (
    SELECT f.*, CAST(s AS DATE) AS day, CAST(b.birth_datetime AS DATE) AS born, d.death_date AS died,
           o.observation_period_start_date AS since, o.observation_period_end_date AS until,
           concept IN (SELECT concept_id FROM concept WHERE standard_concept = 'S' AND trim(coalesce(invalid_reason, '')) = '') AS standard
    FROM facts f
    LEFT JOIN ({{one_row_per_person}}) b USING (person_id)
    LEFT JOIN ({{load_death}}) d USING (person_id)
    LEFT JOIN ({{load_observation_period}}) o USING (person_id)
),
checks AS (
    SELECT etl_module, has_end, unnest([
        {'name': 'before_birth', 'failed': day < born}, {'name': 'after_death', 'failed': day > died},
        {'name': 'outside_period', 'failed': day < since OR day > until}, {'name': 'end_before_start', 'failed': e < s},
        {'name': 'unmapped', 'failed': concept = 0}, {'name': 'not_standard', 'failed': concept <> 0 AND NOT standard}
    ]) AS c
    FROM joined
)
SELECT etl_module, c.name AS check_name, count(*) AS fact_rows, count(*) FILTER (c.failed) AS failed_rows
FROM checks WHERE has_end OR c.name <> 'end_before_start' GROUP BY ALL
