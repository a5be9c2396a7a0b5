-- Cohort hospital stays without discharge, with attendings still current at 2021-01-01.
SELECT DISTINCT e.pat_enc_csn_id, e.pat_id, e.hosp_admsn_time, a.prov_id
FROM encounter e
LEFT JOIN attending a ON a.pat_enc_csn_id = e.pat_enc_csn_id
                      AND (a.attend_to_date IS NULL OR a.attend_to_date > TIMESTAMP '2021-01-01')
WHERE e.enc_type_c = 3 AND e.hosp_disch_time IS NULL AND e.pat_id IN (SELECT pat_id FROM cohort)
