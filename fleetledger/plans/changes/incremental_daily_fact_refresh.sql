SELECT aircraft_id, date_code, flight_hours, flight_cycles,
       CASE WHEN in_second IS NULL THEN 3 WHEN in_first IS NULL THEN 2 ELSE 1 END AS changed_in_batch
FROM {{load_fact_flight_daily}}
NATURAL LEFT JOIN (SELECT *, true AS in_second FROM {{daily_fact_as_entered_before | TIMESTAMP '2024-07-01'}})
NATURAL LEFT JOIN (SELECT *, true AS in_first FROM {{daily_fact_as_entered_before | TIMESTAMP '2024-01-01'}})
