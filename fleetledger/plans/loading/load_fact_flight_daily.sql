SELECT aircraft_id, date_code,
       ({{nearest_integer | sum(micros) | 36000000}} * 0.01)::DECIMAL(10, 2) AS flight_hours,
       count(departure)::INT AS flight_cycles
FROM {{clean_flights}} JOIN {{listed_aircraft}} USING (aircraft_id)
GROUP BY aircraft_id, date_code
