SELECT entity_level, manufacturer, entity, date_code, count(DISTINCT aircraft_id) AS aircraft,
       sum(flight_hours)::DECIMAL(18, 2) AS flight_hours, sum(flight_cycles)::BIGINT AS flight_cycles,
       ({{nearest_integer | 100 * sum(flight_hours) | aircraft}} * 0.01)::DECIMAL(10, 2) AS fh,
       ({{nearest_integer | 100 * sum(flight_cycles) | aircraft}} * 0.01)::DECIMAL(10, 2) AS takeoff
FROM {{load_fact_flight_daily}} JOIN {{aircraft_entities}} USING (aircraft_id)
GROUP BY entity_level, manufacturer, entity, date_code
