-- Opening ADT events paired with the closing event they point to; repeated rows count once.
WITH ev AS (SELECT DISTINCT * FROM adt_event),
seg AS (
    SELECT o.event_id AS open_event_id, c.event_id AS close_event_id, o.pat_id, o.pat_enc_csn_id, o.seq_num_in_enc,
           o.effective_time AS open_time, c.effective_time AS close_time, o.pat_lvl_of_care_c, o.pat_service_c,
           o.room_id, o.bed_id
    FROM ev o
    JOIN ev c ON c.pat_id = o.pat_id AND c.pat_enc_csn_id = o.pat_enc_csn_id AND c.event_id = o.next_out_event_id
    WHERE o.event_type_c NOT IN (4, 5, 6) AND o.seq_num_in_enc IS NOT NULL AND c.event_type_c IN (2, 4)
)
SELECT open_event_id, close_event_id, pat_id, pat_enc_csn_id, seq_num_in_enc, open_time, close_time,
       pat_lvl_of_care_c, pat_service_c
FROM seg
