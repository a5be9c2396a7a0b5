-- Admit source and discharge disposition names of each encounter; unknown codes give NULL.
WITH cl AS (
    SELECT source_vocabulary_id AS v, CAST(trim(source_code) AS BIGINT) AS code, source_name
    FROM code_map WHERE regexp_full_match(trim(source_code), '[0-9]+')
)
SELECT e.pat_enc_csn_id, a.source_name AS admit_source_name, d.source_name AS discharge_name
FROM encounter e
LEFT JOIN cl a ON a.v = 'SH_admit' AND a.code = e.admit_source_c
LEFT JOIN cl d ON d.v = 'SH_discharge' AND d.code = e.disch_disp_c
