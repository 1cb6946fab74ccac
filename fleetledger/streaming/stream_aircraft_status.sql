SELECT aircraft_id, legid AS last_legid, arrival AS last_arrival, arrivalairport AS last_airport,
       count(*) OVER (PARTITION BY aircraft_id) AS total_cycles,
       sum(micros) OVER (PARTITION BY aircraft_id) / 36e8 AS total_hours
FROM {{repaired_flights}}
WHERE completed
QUALIFY row_number() OVER (PARTITION BY aircraft_id ORDER BY arrival DESC, legid DESC) = 1
