-- Total, distinct and repeated rows of the extract tables that carry exact copies.
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows FROM (
SELECT 'staff' AS table_name, (SELECT count(*) FROM staff) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) AS distinct_rows
UNION ALL
SELECT 'cohort', (SELECT count(*) FROM cohort), (SELECT count(*) FROM (SELECT DISTINCT * FROM cohort))
UNION ALL
SELECT 'encounter_dx', (SELECT count(*) FROM encounter_dx), (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter_dx))
UNION ALL
SELECT 'adt_event', (SELECT count(*) FROM adt_event), (SELECT count(*) FROM (SELECT DISTINCT * FROM adt_event))
)
