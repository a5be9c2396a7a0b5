-- ICD codes in force on cohort diagnosis rows with no standard Condition or Observation concept.
WITH xa AS (
    SELECT dx_id, dx_name,
           unnest(CASE WHEN coalesce(len(icd10_codes), 0) = 0 THEN [NULL::VARCHAR] ELSE icd10_codes END) AS icd10_code,
           icd9_codes
    FROM diagnosis
),
xw AS (
    SELECT DISTINCT dx_id, dx_name, icd10_code,
           unnest(CASE WHEN coalesce(len(icd9_codes), 0) = 0 THEN [NULL::VARCHAR] ELSE icd9_codes END) AS icd9_code
    FROM xa
),
mapped AS (
    SELECT DISTINCT s.concept_code
    FROM concept s
    JOIN concept_relationship r ON r.concept_id_1 = s.concept_id AND r.relationship_id = 'Maps to'
    JOIN concept c ON c.concept_id = r.concept_id_2
    WHERE s.vocabulary_id IN ('ICD9CM', 'ICD10CM') AND s.domain_id IN ('Condition', 'Observation')
      AND coalesce(trim(s.invalid_reason), '') = ''
      AND c.standard_concept = 'S' AND coalesce(trim(c.invalid_reason), '') = '' AND c.domain_id = s.domain_id
),
codes AS (
    SELECT dx_id, 'ICD10' AS era, icd10_code AS era_code FROM xw
    UNION
    SELECT dx_id, 'ICD9', icd9_code FROM xw
)
SELECT c.era, c.era_code, count(*) AS dx_rows, count(DISTINCT d.pat_id) AS patients
FROM encounter_dx d
JOIN codes c ON c.dx_id = d.dx_id
    AND c.era = CASE WHEN d.contact_date >= TIMESTAMP '2015-10-01' THEN 'ICD10' ELSE 'ICD9' END
WHERE d.pat_id IN (SELECT pat_id FROM cohort)
  AND c.era_code IS NOT NULL AND rtrim(c.era_code) NOT IN (SELECT concept_code FROM mapped)
GROUP BY c.era, c.era_code
