WITH clean AS {{clean_flights}},
flying AS (
    SELECT aircraft_id, month_code, sum(micros) AS airborne, count(departure) AS cycles,
           count(*) FILTER (delayed) AS delays, count(*) FILTER (cancelled) AS cancellations,
           sum(late) FILTER (delayed) AS lateness
    FROM clean GROUP BY ALL
), grounded AS (
    SELECT aircraft_id, month_code, sum(programmed_micros) AS programmed, sum(other_micros) AS other
    FROM {{measured_slots}} GROUP BY ALL
)
SELECT aircraft_id, month_code,
       ({{nearest_integer | coalesce(airborne, 0) | 36000000}} * 0.01)::DECIMAL(10, 2) AS flight_hours,
       coalesce(cycles, 0)::INT AS flight_cycles,
       ({{nearest_integer | coalesce(programmed, 0) | 864000000}} * 0.01)::DECIMAL(10, 2) AS adoss,
       ({{nearest_integer | coalesce(other, 0) | 864000000}} * 0.01)::DECIMAL(10, 2) AS adosu,
       coalesce(delays, 0)::INT AS delays,
       coalesce(cancellations, 0)::INT AS cancellations,
       (CASE WHEN lateness % 120000000 = 30000000 THEN lateness // 60000000
             ELSE {{nearest_integer | coalesce(lateness, 0) | 60000000}} END)::INT AS total_delay_minutes
FROM flying FULL JOIN grounded USING (aircraft_id, month_code)
WHERE aircraft_id IN (SELECT aircraft_reg_code FROM aircraft_lookup) AND month_code IN (SELECT month_code FROM clean)
