-- Segment label: department and procedure, or department, room, bed and service, cut to 50.
WITH ev AS (SELECT DISTINCT * FROM adt_event),
seg AS (
    SELECT o.event_id AS open_event_id, c.event_id AS close_event_id, o.pat_id, o.pat_enc_csn_id, o.seq_num_in_enc,
           o.effective_time AS open_time, c.effective_time AS close_time, o.pat_lvl_of_care_c, o.pat_service_c,
           o.room_id, o.bed_id
    FROM ev o
    JOIN ev c ON c.pat_id = o.pat_id AND c.pat_enc_csn_id = o.pat_enc_csn_id AND c.event_id = o.next_out_event_id
    WHERE o.event_type_c NOT IN (4, 5, 6) AND o.seq_num_in_enc IS NOT NULL AND c.event_type_c IN (2, 4)
),
cl AS (
    SELECT source_vocabulary_id AS v, TRY_CAST(trim(source_code) AS BIGINT) AS code, source_name, target_concept_id
    FROM code_map WHERE regexp_full_match(trim(source_code), '[0-9]+')
)
SELECT s.open_event_id,
       left(CASE WHEN e.appt_prc_name IS NOT NULL THEN e.department_name || '_' || e.appt_prc_name
                 WHEN s.room_id IS NOT NULL AND sv.source_name IS NOT NULL
                     THEN e.department_name || '_' || s.room_id || '_' || s.bed_id || '_' || sv.source_name
                 ELSE e.department_name END, 50) AS label
FROM seg s
JOIN encounter e ON e.pat_enc_csn_id = s.pat_enc_csn_id
LEFT JOIN cl sv ON sv.v = 'SH_service' AND sv.code = s.pat_service_c
