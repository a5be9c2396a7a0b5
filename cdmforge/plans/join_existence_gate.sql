-- Specimens whose site code has at least one entry in the local site list.
SELECT * FROM lab_specimen s
WHERE EXISTS (
    SELECT 1 FROM code_map m
    WHERE m.source_vocabulary_id = 'SH_anatomic_site' AND regexp_full_match(trim(m.source_code), '[0-9]+')
      AND TRY_CAST(trim(m.source_code) AS BIGINT) = s.spec_source_c
)
