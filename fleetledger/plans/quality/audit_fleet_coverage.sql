WITH bookings(aircraft_id, kind, day) AS (
    SELECT aircraftregistration, 'flight', scheduleddeparture::DATE FROM flights
    UNION ALL SELECT aircraftregistration, 'slot', scheduleddeparture::DATE FROM maintenance_slots
)
SELECT aircraft_id, 'unlisted' AS problem, count(*) FILTER (kind = 'flight') AS flights,
       count(*) FILTER (kind = 'slot') AS slots, min(day) AS first_day, max(day) AS last_day
FROM bookings ANTI JOIN {{listed_aircraft}} USING (aircraft_id)
WHERE aircraft_id IS NOT NULL
GROUP BY aircraft_id
UNION ALL
SELECT aircraft_id, 'idle', 0, 0, NULL, NULL FROM {{listed_aircraft}} ANTI JOIN bookings USING (aircraft_id)
