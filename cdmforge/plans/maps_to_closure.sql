-- 'Maps to' followed from ICD Condition sources until a valid standard Condition concept, fewest hops.
WITH RECURSIVE
src AS (SELECT concept_id FROM concept
        WHERE vocabulary_id IN ('ICD9CM', 'ICD10CM') AND domain_id = 'Condition'
          AND coalesce(trim(invalid_reason), '') = ''),
tgt AS (SELECT concept_id FROM concept
        WHERE standard_concept = 'S' AND coalesce(trim(invalid_reason), '') = '' AND domain_id = 'Condition'),
e AS (SELECT DISTINCT concept_id_1 AS f, concept_id_2 AS t FROM concept_relationship
      WHERE relationship_id = 'Maps to' AND concept_id_1 <> concept_id_2),
w(s, n, hops) USING KEY (s, n) AS (
    SELECT concept_id, concept_id, 0 FROM src
    UNION
    SELECT w.s, e.t, w.hops + 1
    FROM w JOIN e ON e.f = w.n
    WHERE (w.hops = 0 OR w.n NOT IN (SELECT concept_id FROM tgt))
      AND NOT EXISTS (SELECT 1 FROM recurring.w r WHERE r.s = w.s AND r.n = e.t)
)
SELECT s AS source_concept_id, n AS standard_concept_id, hops
FROM w WHERE hops > 0 AND n IN (SELECT concept_id FROM tgt)
