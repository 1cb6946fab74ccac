WITH alerts AS (
    SELECT aircraft_id, deadline + 1 AS since, coalesce(cleared_on, 'infinity'::DATE) AS until
    FROM {{stream_repair_deadline_alerts}}
    WHERE since < until
),
starts AS (
    SELECT own.aircraft_id, own.since, max(other.until) AS until, count(*) FILTER (other.until > own.since) AS standing,
           min(other.since) = own.since AS begins
    FROM (SELECT DISTINCT aircraft_id, since FROM alerts) AS own
    JOIN alerts AS other ON other.aircraft_id = own.aircraft_id AND own.since BETWEEN other.since AND other.until
    GROUP BY own.aircraft_id, own.since
),
spells AS (
    SELECT aircraft_id, min(since) AS first_day, max(until) AS until, max(standing) AS most_overdue
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY aircraft_id ORDER BY since) AS spell FROM starts)
    GROUP BY aircraft_id, spell
)
SELECT spells.aircraft_id, first_day, nullif(until, 'infinity'::DATE) AS cleared_on, most_overdue,
       count(legid) AS flights, coalesce(sum(micros), 0) / 36e8 AS flight_hours
FROM spells LEFT JOIN {{flown_flights}} AS flown
  ON flown.aircraft_id = spells.aircraft_id AND date_code >= first_day AND date_code < until
GROUP BY ALL
