-- Specimens with a collected or a received time.
SELECT * FROM lab_specimen WHERE coalesce(spec_dtm_collected, spec_dtm_received) IS NOT NULL
