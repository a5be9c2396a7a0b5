-- Distinct diagnosis rows dated more than 30 days after their encounter, with the gap in days.
SELECT DISTINCT d.pat_enc_csn_id, d.dx_id, d.line, d.contact_date,
       CAST(date_diff('day', CAST(e.contact_date AS DATE), CAST(d.contact_date AS DATE)) AS INTEGER) AS gap_days
FROM encounter_dx d JOIN encounter e ON e.pat_enc_csn_id = d.pat_enc_csn_id
WHERE d.contact_date > e.contact_date + INTERVAL 30 DAY
