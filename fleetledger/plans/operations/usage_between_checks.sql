WITH checks AS (
    SELECT *, lag(check_start) OVER (PARTITION BY aircraft_id ORDER BY check_start) AS previous_check
    FROM (SELECT DISTINCT aircraft_id, slot_start AS check_start FROM {{measured_slots}}
          WHERE planned AND aircraft_id IS NOT NULL)
)
SELECT c.*, count(legid) AS flight_cycles, coalesce(sum(micros), 0) / 36e8 AS flight_hours
FROM checks c
LEFT JOIN {{flown_flights}} f
    ON f.aircraft_id = c.aircraft_id AND departure < check_start AND departure >= coalesce(previous_check, '-infinity')
GROUP BY ALL
