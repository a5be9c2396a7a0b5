-- Staff sex codes through the local gender list; only matches with a target concept.
WITH cl AS (
    SELECT CAST(trim(source_code) AS BIGINT) AS code, source_name, target_concept_id
    FROM code_map
    WHERE source_vocabulary_id = 'SH_gender' AND regexp_full_match(trim(source_code), '[0-9]+')
      AND target_concept_id IS NOT NULL
)
SELECT s.prov_id, s.sex_c AS code, cl.source_name, cl.target_concept_id AS concept_id
FROM staff s JOIN cl ON cl.code = s.sex_c
