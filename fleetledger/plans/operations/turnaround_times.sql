WITH pairs AS (
    SELECT arrivalairport AS airport, manufacturer, model,
           lead(departureairport) OVER rotation != arrivalairport AS broken,
           (epoch_us(lead(departure) OVER rotation) - epoch_us(arrival)) / 6e7 AS minutes
    FROM {{flown_flights}} JOIN {{listed_aircraft}} USING (aircraft_id)
    WINDOW rotation AS (PARTITION BY aircraft_id ORDER BY departure, legid)
)
SELECT airport, manufacturer, model, count(*) FILTER (NOT broken) AS turnarounds, count(*) FILTER (broken) AS breaks,
       avg(minutes) FILTER (NOT broken) AS mean_minutes, median(minutes) FILTER (NOT broken) AS median_minutes
FROM pairs
WHERE broken OR (NOT broken AND minutes <= 360)
GROUP BY ALL
