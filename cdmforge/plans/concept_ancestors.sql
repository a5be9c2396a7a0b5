-- Every ancestor of each concept through 'Is a' edges, with the fewest edges on a path.
WITH RECURSIVE
e AS (SELECT DISTINCT concept_id_1 AS child, concept_id_2 AS parent FROM concept_relationship
      WHERE relationship_id = 'Is a'),
t(descendant_concept_id, ancestor_concept_id, min_levels) USING KEY (descendant_concept_id, ancestor_concept_id) AS (
    SELECT child, parent, 1 FROM e
    UNION
    SELECT t.descendant_concept_id, e.parent, t.min_levels + 1
    FROM t JOIN e ON e.child = t.ancestor_concept_id
    WHERE NOT EXISTS (SELECT 1 FROM recurring.t r
                      WHERE r.descendant_concept_id = t.descendant_concept_id AND r.ancestor_concept_id = e.parent)
)
SELECT descendant_concept_id, ancestor_concept_id, min_levels FROM t
