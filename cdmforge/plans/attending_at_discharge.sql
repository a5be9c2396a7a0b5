-- Attendings whose interval (open end: 2021-01-01) covers each hospital stay's discharge time.
SELECT DISTINCT e.pat_enc_csn_id, e.hosp_disch_time, a.prov_id
FROM encounter e
LEFT JOIN attending a ON a.pat_enc_csn_id = e.pat_enc_csn_id AND a.attend_from_date <= e.hosp_disch_time
                      AND e.hosp_disch_time <= coalesce(a.attend_to_date, TIMESTAMP '2021-01-01')
WHERE e.enc_type_c = 3
