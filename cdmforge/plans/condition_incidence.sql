-- New cases per 1,000 years at risk, counted day by day: a person is at risk up to the onset of the condition.
WITH person AS (
    SELECT o.person_id, observation_period_start_date AS since, observation_period_end_date AS until, gender_concept_id, year_of_birth
    FROM ({{load_observation_period}}) o JOIN ({{one_row_per_person}}) p USING (person_id)
),
onset AS (
    SELECT condition_concept_id, person_id, min(condition_start_date) AS onset
    FROM ({{union_modules}}) WHERE condition_start_date IS NOT NULL GROUP BY ALL
),
years AS (
    SELECT *, CAST(floor((calendar_year - year_of_birth) / 10.0) * 10 AS INTEGER) AS age_group,
           greatest(since, make_date(calendar_year, 1, 1)) AS first_day, least(until, make_date(calendar_year, 12, 31)) AS last_day
    FROM (SELECT *, CAST(unnest(range(year(since), year(until) + 1)) AS INTEGER) AS calendar_year FROM person)
),
cases AS (
    SELECT condition_concept_id, calendar_year, gender_concept_id, age_group, count(*) AS new_cases
    FROM onset JOIN years USING (person_id) WHERE onset BETWEEN first_day AND last_day GROUP BY ALL
),
at_risk AS (
    SELECT c.condition_concept_id, c.calendar_year, c.gender_concept_id, c.age_group, c.new_cases,
           sum(greatest(0, date_diff('day', first_day, least(last_day, coalesce(o.onset, last_day))) + 1)) AS person_days
    FROM cases c
    JOIN years y ON y.calendar_year = c.calendar_year AND y.gender_concept_id IS NOT DISTINCT FROM c.gender_concept_id
        AND y.age_group IS NOT DISTINCT FROM c.age_group
    LEFT JOIN onset o ON o.person_id = y.person_id AND o.condition_concept_id = c.condition_concept_id
    GROUP BY ALL
)
SELECT condition_concept_id, calendar_year, gender_concept_id, age_group, new_cases, CAST(person_days AS BIGINT) AS person_days,
       new_cases * 1000 * 365.25::DOUBLE / person_days AS rate
FROM at_risk
