-- Valid ICD concepts of the Condition domain, double quotes removed from names.
SELECT concept_id, concept_code, replace(concept_name, '"', '') AS concept_name, vocabulary_id
FROM concept
WHERE vocabulary_id IN ('ICD9CM', 'ICD10CM') AND domain_id = 'Condition'
  AND coalesce(trim(invalid_reason), '') = ''
