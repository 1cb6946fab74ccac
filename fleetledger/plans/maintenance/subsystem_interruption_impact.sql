WITH links AS (
    SELECT DISTINCT left(subsystem, 2) AS chapter, legid, aircraft_id, cancelled, passengers, late
    FROM operation_interruptions
    JOIN maintenance_events USING (maintenanceid)
    JOIN {{repaired_flights}} USING (flightid)
    WHERE regexp_full_match(subsystem, '[0-9]{4}')
)
SELECT manufacturer, model, chapter, count(*) AS flights_hit, count(*) FILTER (cancelled) AS cancellations,
       coalesce(sum(passengers), 0)::BIGINT AS passengers, sum(if(late > 0, late, 0)) / 6e7 AS late_minutes
FROM links JOIN {{listed_aircraft}} USING (aircraft_id)
GROUP BY manufacturer, model, chapter
