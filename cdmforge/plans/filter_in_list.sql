-- ADT events that can open a segment: type not 4, 5 or 6 (NULL fails), with a sequence number.
SELECT event_id AS open_event_id, next_out_event_id, pat_id, pat_enc_csn_id, seq_num_in_enc,
       effective_time AS open_time, pat_lvl_of_care_c, pat_service_c, room_id, bed_id
FROM adt_event
WHERE event_type_c NOT IN (4, 5, 6) AND seq_num_in_enc IS NOT NULL
