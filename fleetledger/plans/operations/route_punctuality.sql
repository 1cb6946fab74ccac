SELECT departureairport, arrivalairport, year, count(late) AS flight_cycles,
       count(*) FILTER (cancelled) AS cancellations, count(*) FILTER (delayed) AS delays,
       list(late ORDER BY late NULLS LAST)[(count(late) + 1) // 2] / 6e7 AS p50_minutes,
       list(late ORDER BY late NULLS LAST)[(9 * count(late) + 9) // 10] / 6e7 AS p90_minutes
FROM {{clean_flights}}
WHERE departureairport IS NOT NULL AND arrivalairport IS NOT NULL
GROUP BY 1, 2, 3
