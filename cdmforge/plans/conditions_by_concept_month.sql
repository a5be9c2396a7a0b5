-- Rows and distinct persons per standard condition concept and month, over all four condition loads.
WITH c AS (
{{union_modules}}
)
SELECT condition_concept_id, CAST(date_trunc('month', condition_start_date) AS DATE) AS month,
       count(*) AS rows, count(DISTINCT person_id) AS persons
FROM c GROUP BY 1, 2
