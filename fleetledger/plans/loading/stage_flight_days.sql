SELECT aircraft_id, date_code, sum(micros) / 36e8 AS flight_hours, count(departure) AS flight_cycles,
       count(*) FILTER (cancelled) AS cancellations, count(*) FILTER (delayed) AS delays,
       sum(if(delayed, late, 0)) / 6e7 AS delay_minutes
FROM {{clean_flights}}
GROUP BY ALL
