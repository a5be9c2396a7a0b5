-- Segment ids, rank in the stay, and links by rank arithmetic (ties kept as they fall).
WITH ev AS (SELECT DISTINCT * FROM adt_event),
seg AS (
    SELECT o.event_id AS open_event_id, c.event_id AS close_event_id, o.pat_id, o.pat_enc_csn_id, o.seq_num_in_enc,
           o.effective_time AS open_time, c.effective_time AS close_time, o.pat_lvl_of_care_c, o.pat_service_c,
           o.room_id, o.bed_id
    FROM ev o
    JOIN ev c ON c.pat_id = o.pat_id AND c.pat_enc_csn_id = o.pat_enc_csn_id AND c.event_id = o.next_out_event_id
    WHERE o.event_type_c NOT IN (4, 5, 6) AND o.seq_num_in_enc IS NOT NULL AND c.event_type_c IN (2, 4)
),
n AS (
    SELECT open_event_id,
           row_number() OVER (ORDER BY pat_enc_csn_id, seq_num_in_enc NULLS FIRST, open_time NULLS FIRST,
                              open_event_id) AS vid,
           rank() OVER (PARTITION BY pat_enc_csn_id ORDER BY seq_num_in_enc NULLS FIRST, open_time NULLS FIRST) AS rnk
    FROM seg
)
SELECT open_event_id, vid AS visit_detail_id, rnk AS rank,
       CASE WHEN rnk <> 1 THEN vid - 1 END AS preceding_visit_detail_id,
       vid - rnk + 1 AS visit_detail_parent_id
FROM n
