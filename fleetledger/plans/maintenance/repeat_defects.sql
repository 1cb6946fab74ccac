WITH gaps AS (
    SELECT *,
           reportingdate - lag(reportingdate) OVER (PARTITION BY aircraft_id, subsystem ORDER BY reportingdate) AS gap
    FROM postflight_reports JOIN {{listed_aircraft}} ON aircraft_id = aircraftregistration
    WHERE reportingdate IS NOT NULL AND regexp_full_match(subsystem, '[0-9]{4}')
), numbered AS (
    SELECT *, count(*) FILTER (gap > 10) OVER (PARTITION BY aircraft_id, subsystem ORDER BY reportingdate) AS episode
    FROM gaps
)
SELECT aircraft_id, subsystem, min(reportingdate) AS first_day, max(reportingdate) AS last_day,
       count(DISTINCT reportid) AS reports, count(DISTINCT reporteurid) AS reporters
FROM numbered
GROUP BY aircraft_id, subsystem, episode HAVING reports >= 3
