SELECT departureairport, arrivalairport, count(*) AS flights_estimate, (sum(count(*)) OVER ())::BIGINT AS total_flights
FROM flights
WHERE NOT cancelled AND departureairport IS NOT NULL AND arrivalairport IS NOT NULL
GROUP BY 1, 2
QUALIFY 200 * flights_estimate >= total_flights
