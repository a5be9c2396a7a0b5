-- The diagnosis rows as stored.
SELECT * FROM encounter_dx
