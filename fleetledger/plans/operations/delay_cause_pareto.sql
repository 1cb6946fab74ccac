WITH causes AS (
    SELECT manufacturer, year,
           CASE WHEN delaycode IS NULL THEN 'none' WHEN regexp_full_match(delaycode, '[0-9]{2}') THEN delaycode
                ELSE 'invalid' END AS cause,
           count(*) AS delays, sum(late) AS lateness
    FROM {{flown_flights}} JOIN {{listed_aircraft}} USING (aircraft_id)
    WHERE delayed
    GROUP BY ALL
)
SELECT manufacturer, year, cause, delays, lateness / 6e7 AS delay_minutes, (row_number() OVER ranking)::INT AS place,
       sum(lateness) OVER ranking / sum(lateness) OVER (PARTITION BY manufacturer, year) AS cumulative_share
FROM causes
WINDOW ranking AS (PARTITION BY manufacturer, year ORDER BY lateness DESC, cause)
