-- code:name labels of valid ICD Condition concepts, quotes removed, cut to 50 characters.
SELECT concept_id, left(concept_code || ':' || replace(concept_name, '"', ''), 50) AS label
FROM concept
WHERE vocabulary_id IN ('ICD9CM', 'ICD10CM') AND domain_id = 'Condition'
  AND coalesce(trim(invalid_reason), '') = ''
