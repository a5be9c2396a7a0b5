-- Rows per target table and module after a full refresh: each job's rows, written once.
SELECT 'provider' AS table_name, CAST(NULL AS VARCHAR) AS etl_module, count(*) AS row_count FROM ({{load_provider}})
UNION ALL
SELECT 'person', NULL, count(*) FROM ({{load_person}})
UNION ALL
SELECT 'visit_detail', 'load_visit_detail', count(*) FROM ({{load_visit_detail}})
UNION ALL
SELECT 'condition_occurrence', 'load_condition_icd_amb', count(*) FROM ({{load_condition_icd_amb}})
UNION ALL
SELECT 'condition_occurrence', 'load_condition_icd_hsp', count(*) FROM ({{load_condition_icd_hsp}})
UNION ALL
SELECT 'condition_occurrence', 'load_condition_snomed_amb', count(*) FROM ({{load_condition_snomed_amb}})
UNION ALL
SELECT 'condition_occurrence', 'load_condition_snomed_hsp', count(*) FROM ({{load_condition_snomed_hsp}})
UNION ALL
SELECT 'observation', 'load_observation_amb', count(*) FROM ({{load_observation_amb}})
UNION ALL
SELECT 'observation', 'load_observation_hsp', count(*) FROM ({{load_observation_hsp}})
UNION ALL
SELECT 'specimen', 'load_specimen', count(*) FROM ({{load_specimen}})
