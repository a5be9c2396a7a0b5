-- Distinct staff ids that are one or more ASCII digits once trimmed, with their 64-bit value.
SELECT DISTINCT prov_id, CAST(trim(prov_id) AS BIGINT) AS provider_id
FROM staff
WHERE regexp_full_match(trim(prov_id), '[0-9]+')
