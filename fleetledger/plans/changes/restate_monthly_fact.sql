WITH corrected AS {{merge_flight_corrections}},
original AS {{load_fact_flight_monthly}},
restated AS (WITH flights AS (FROM corrected) SELECT * FROM {{load_fact_flight_monthly}})
SELECT aircraft_id, month_code,
       coalesce(o.flight_hours, 0)::DECIMAL(10, 2) AS old_hours,
       coalesce(r.flight_hours, 0)::DECIMAL(10, 2) AS new_hours,
       coalesce(o.flight_cycles, 0) AS old_cycles, coalesce(r.flight_cycles, 0) AS new_cycles,
       coalesce(o.cancellations, 0) AS old_cancellations, coalesce(r.cancellations, 0) AS new_cancellations
FROM original o FULL JOIN restated r USING (aircraft_id, month_code)
WHERE old_hours != new_hours OR old_cycles != new_cycles OR old_cancellations != new_cancellations
