-- Facts with a loaded visit, and their provider and care site where those are loaded.
WITH facts AS (
    SELECT 'load_visit_detail' AS etl_module, person_id, visit_detail_concept_id AS concept_id, visit_detail_start_datetime AS start_datetime,
           visit_occurrence_id, provider_id, care_site_id, true AS own_site FROM ({{load_visit_detail}})
    UNION ALL
    SELECT etl_module, person_id, condition_concept_id, condition_start_datetime, visit_occurrence_id, provider_id, NULL, false
    FROM ({{union_modules}})
    UNION ALL
    SELECT etl_module, person_id, observation_concept_id, observation_datetime, visit_occurrence_id, provider_id, NULL, false
    FROM ({{load_observation_amb}})
    UNION ALL
    SELECT etl_module, person_id, observation_concept_id, observation_datetime, visit_occurrence_id, provider_id, NULL, false
    FROM ({{load_observation_hsp}})
),
visit AS ({{load_visit_occurrence}}),
site AS ({{load_care_site}})
SELECT f.etl_module, f.person_id, f.concept_id, f.start_datetime, f.visit_occurrence_id, v.visit_source_value,
       CASE WHEN f.provider_id IN (SELECT provider_id FROM ({{load_provider}})) THEN f.provider_id END AS provider_id,
       site.care_site_id, site.care_site_name
FROM facts f
JOIN visit v ON v.visit_occurrence_id = f.visit_occurrence_id
LEFT JOIN site ON site.care_site_id = CASE WHEN f.own_site THEN f.care_site_id ELSE v.care_site_id END
