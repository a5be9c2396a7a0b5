-- Patient sex codes through the local gender list: every match a row, 0 when unmapped.
WITH cl AS (
    SELECT CAST(trim(source_code) AS BIGINT) AS code, source_name, target_concept_id
    FROM code_map
    WHERE source_vocabulary_id = 'SH_gender' AND regexp_full_match(trim(source_code), '[0-9]+')
)
SELECT p.pat_id, p.sex_c AS code, cl.source_name, coalesce(cl.target_concept_id, 0) AS concept_id
FROM patient p LEFT JOIN cl ON cl.code = p.sex_c
