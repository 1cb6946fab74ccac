-- What each uncleaned flight, slot and report adds to the totals, with its aircraft's listed manufacturer and the
-- label under which the queries on the raw sources report it.
WITH contributions AS (
    SELECT 'flight' AS kind, aircraftregistration AS aircraft_id, year(scheduleddeparture)::VARCHAR AS year,
           if(cancelled, 0, epoch_us(actualarrival) - epoch_us(actualdeparture)) AS airborne,
           if(cancelled, 0, 1) AS cycles,
           if(cancelled, 1, 0) AS cancellations,
           if(NOT cancelled AND actualarrival > scheduledarrival + INTERVAL 15 MINUTE, 1, 0) AS delays,
           delays * (epoch_us(actualarrival) - epoch_us(scheduledarrival)) AS lateness
    FROM flights
    UNION ALL BY NAME
    SELECT 'slot' AS kind, aircraft_id, year, programmed_micros AS programmed, other_micros AS other
    FROM {{measured_slots}}
    UNION ALL BY NAME
    SELECT 'report' AS kind, aircraftregistration AS aircraft_id, year(reportingdate)::VARCHAR AS year,
           reporteurclass AS role
    FROM postflight_reports WHERE reportingdate IS NOT NULL
)
SELECT kind, aircraft_id, year, role, manufacturer,
       if(manufacturer IN ('Veltrane', 'Korvanth'), manufacturer, aircraft_id) AS label,
       coalesce(COLUMNS(['airborne', 'cycles', 'cancellations', 'delays', 'lateness', 'programmed', 'other']), 0)
FROM contributions LEFT JOIN {{listed_aircraft}} USING (aircraft_id)
