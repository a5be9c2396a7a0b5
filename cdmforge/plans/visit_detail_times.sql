-- Segment start (first known of opening, check-in, appointment, contact) and guarded end.
WITH ev AS (SELECT DISTINCT * FROM adt_event),
seg AS (
    SELECT o.event_id AS open_event_id, c.event_id AS close_event_id, o.pat_id, o.pat_enc_csn_id, o.seq_num_in_enc,
           o.effective_time AS open_time, c.effective_time AS close_time, o.pat_lvl_of_care_c, o.pat_service_c,
           o.room_id, o.bed_id
    FROM ev o
    JOIN ev c ON c.pat_id = o.pat_id AND c.pat_enc_csn_id = o.pat_enc_csn_id AND c.event_id = o.next_out_event_id
    WHERE o.event_type_c NOT IN (4, 5, 6) AND o.seq_num_in_enc IS NOT NULL AND c.event_type_c IN (2, 4)
),
t AS (
    SELECT s.open_event_id,
           coalesce(s.open_time, e.checkin_time, e.appt_time, e.contact_date) AS start_time,
           coalesce(s.close_time, e.hosp_disch_time, e.checkout_time) AS e1,
           coalesce(e.hosp_disch_time, e.checkout_time) AS e2
    FROM seg s JOIN encounter e ON e.pat_enc_csn_id = s.pat_enc_csn_id
)
SELECT open_event_id, start_time,
       CASE WHEN e1 >= start_time THEN e1 WHEN e2 >= start_time THEN e2 END AS end_time
FROM t
