WITH delayed_flights AS (
    SELECT manufacturer, model, coalesce(departureairport, '') AS airport,
           CASE WHEN delaycode IS NULL THEN 'none' WHEN regexp_full_match(delaycode, '[0-9]{2}') THEN delaycode
                ELSE 'invalid' END AS cause,
           month_code, aircraft_id, late
    FROM {{flown_flights}} JOIN {{listed_aircraft}} USING (aircraft_id)
    WHERE delayed
)
SELECT manufacturer, model, airport, cause, month_code,
       count(*) AS delays, count(DISTINCT aircraft_id) AS aircraft, sum(late) / 6e7 AS delay_minutes
FROM delayed_flights
GROUP BY CUBE ((manufacturer, model), airport, cause, month_code)
HAVING delays >= 5 AND 2000 * delays >= (SELECT count(*) FROM delayed_flights)
