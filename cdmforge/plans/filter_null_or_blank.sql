-- Concepts whose invalid_reason is NULL, empty or blank.
SELECT * FROM concept WHERE coalesce(trim(invalid_reason), '') = ''
