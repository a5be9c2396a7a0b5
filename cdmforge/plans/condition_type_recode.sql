-- Condition type from the primary flag and stop reason from the disposition, per diagnosis row.
SELECT d.pat_enc_csn_id, d.dx_id,
       CASE WHEN d.primary_dx_yn = 'Y' THEN 44786627 ELSE 44786629 END AS condition_type_concept_id,
       CASE WHEN e.disch_disp_c = 20 THEN 'Expired' ELSE 'Discharged' END AS stop_reason
FROM encounter_dx d JOIN encounter e ON e.pat_enc_csn_id = d.pat_enc_csn_id
