-- Address key of each patient: address parts run together, NULL as empty, cut to 50 characters.
SELECT pat_id,
       left(coalesce(add_line_1, '') || coalesce(add_line_2, '') || coalesce(city, '')
            || coalesce(left(state_abbr, 2), '') || coalesce(zip, '') || coalesce(county_c, ''), 50)
           AS location_source_value
FROM patient
