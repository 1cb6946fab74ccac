SELECT coalesce(manufacturer, '') AS manufacturer, coalesce(model, '') AS model, date_code, count(*) AS entered,
       count(*) FILTER (cancelled) AS cancellations, count(*) FILTER (completed) AS flight_cycles,
       count(*) FILTER (delayed) AS delays, sum(micros) / 36e8 AS flight_hours
FROM {{repaired_flights}} LEFT JOIN {{listed_aircraft}} USING (aircraft_id)
GROUP BY 1, 2, 3
