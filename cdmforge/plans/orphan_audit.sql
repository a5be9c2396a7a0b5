-- Fact rows of a full refresh whose person, or non-null provider, is missing from the loaded parents.
WITH facts AS (
SELECT 'visit_detail' AS table_name, 'load_visit_detail' AS etl_module, person_id, provider_id AS provider_id FROM ({{load_visit_detail}})
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'load_condition_icd_amb' AS etl_module, person_id, provider_id AS provider_id FROM ({{load_condition_icd_amb}})
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'load_condition_icd_hsp' AS etl_module, person_id, provider_id AS provider_id FROM ({{load_condition_icd_hsp}})
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'load_condition_snomed_amb' AS etl_module, person_id, provider_id AS provider_id FROM ({{load_condition_snomed_amb}})
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'load_condition_snomed_hsp' AS etl_module, person_id, provider_id AS provider_id FROM ({{load_condition_snomed_hsp}})
UNION ALL
SELECT 'observation' AS table_name, 'load_observation_amb' AS etl_module, person_id, provider_id AS provider_id FROM ({{load_observation_amb}})
UNION ALL
SELECT 'observation' AS table_name, 'load_observation_hsp' AS etl_module, person_id, provider_id AS provider_id FROM ({{load_observation_hsp}})
UNION ALL
SELECT 'specimen' AS table_name, 'load_specimen' AS etl_module, person_id, NULL AS provider_id FROM ({{load_specimen}})
)
SELECT table_name, etl_module, 'person' AS link, count(*) AS orphan_rows FROM facts
WHERE person_id NOT IN (SELECT person_id FROM ({{load_person}})) GROUP BY ALL
UNION ALL
SELECT table_name, etl_module, 'provider', count(*) FROM facts
WHERE provider_id NOT IN (SELECT provider_id FROM ({{load_provider}})) GROUP BY ALL
