SELECT departureairport AS airport, time_bucket(INTERVAL 3 HOURS, scheduleddeparture) - earlier AS window_start,
       count(*) AS scheduled, count(*) FILTER (cancelled) AS cancellations, count(*) FILTER (delayed) AS delays
FROM (SELECT *, unnest([INTERVAL 0 HOURS, INTERVAL 3 HOURS]) AS earlier FROM {{repaired_flights}})
WHERE departureairport IS NOT NULL
GROUP BY ALL
