-- Cohort rows with the person id: participant id without its first character and trailing spaces.
SELECT DISTINCT participant_id, pat_id, TRY_CAST(rtrim(substr(participant_id, 2)) AS BIGINT) AS person_id
FROM cohort
