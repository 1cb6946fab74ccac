WITH reached AS (
    SELECT *, max(arrival) OVER (PARTITION BY aircraft_id ORDER BY departure, legid
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM {{repaired_flights}}
    WHERE completed
), numbered AS (
    SELECT *, count(*) FILTER (departure > busy_until + INTERVAL 6 HOURS)
                  OVER (PARTITION BY aircraft_id ORDER BY departure) AS duty
    FROM reached
)
SELECT aircraft_id, min(departure) AS duty_start, max(arrival) AS duty_end, count(*) AS legs,
       sum(micros) / 36e8 AS flight_hours
FROM numbered
GROUP BY aircraft_id, duty
