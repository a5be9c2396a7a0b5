-- One 'Maps to' hop from valid ICD Condition concepts to valid standard Condition concepts.
WITH src AS (
    SELECT concept_id, concept_code FROM concept
    WHERE vocabulary_id IN ('ICD9CM', 'ICD10CM') AND domain_id = 'Condition'
      AND coalesce(trim(invalid_reason), '') = ''
),
std AS (
    SELECT concept_id FROM concept
    WHERE standard_concept = 'S' AND coalesce(trim(invalid_reason), '') = '' AND domain_id = 'Condition'
)
SELECT DISTINCT src.concept_id AS source_concept_id, src.concept_code AS source_code,
       r.concept_id_2 AS standard_concept_id
FROM src
JOIN concept_relationship r ON r.concept_id_1 = src.concept_id AND r.relationship_id = 'Maps to'
JOIN std ON std.concept_id = r.concept_id_2
