-- Per setting, diagnosis occurrences loaded by the ICD route, the SNOMED route, or both.
WITH c AS (
{{union_modules}}
),
o AS (
    SELECT CASE WHEN etl_module LIKE '%_amb' THEN 'amb' ELSE 'hsp' END AS setting,
           person_id, visit_occurrence_id, condition_start_datetime, condition_source_value,
           max(CASE WHEN etl_module LIKE '%icd%' THEN 1 ELSE 0 END) AS icd,
           max(CASE WHEN etl_module LIKE '%snomed%' THEN 1 ELSE 0 END) AS sno
    FROM c GROUP BY ALL
)
SELECT setting,
       count(*) FILTER (WHERE icd = 1 AND sno = 1) AS both_routes,
       count(*) FILTER (WHERE icd = 1 AND sno = 0) AS icd_only,
       count(*) FILTER (WHERE icd = 0 AND sno = 1) AS snomed_only
FROM o GROUP BY setting
