-- Diagnosis rows of cohort members with the participant id and the person id.
WITH coh AS (
    SELECT DISTINCT participant_id, pat_id, TRY_CAST(rtrim(substr(participant_id, 2)) AS BIGINT) AS person_id
    FROM cohort
)
SELECT d.*, coh.participant_id, coh.person_id
FROM encounter_dx d JOIN coh ON coh.pat_id = d.pat_id
