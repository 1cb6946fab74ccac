WITH years AS (
    SELECT manufacturer, model, year, aircraft_id, count(departure) AS flight_cycles,
           count(*) FILTER (cancelled OR delayed) AS disruptions,
           (100 - {{nearest_integer | 10000 * disruptions | flight_cycles}} * 0.01)::DECIMAL(18, 2) AS tdr
    FROM {{clean_flights}} JOIN {{listed_aircraft}} USING (aircraft_id)
    GROUP BY manufacturer, model, year, aircraft_id
)
SELECT manufacturer, model, year,
       (row_number() OVER (PARTITION BY manufacturer, model, year ORDER BY tdr, aircraft_id))::INT AS place,
       aircraft_id, flight_cycles, disruptions, tdr
FROM years
WHERE flight_cycles >= 20
QUALIFY place <= 5
