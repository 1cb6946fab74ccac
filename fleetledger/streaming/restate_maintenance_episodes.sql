WITH starts AS (
    SELECT airport, aircraftregistration AS aircraft_id, starttime, max(endtime) AS latest_end, count(*) AS events,
           count(*) FILTER (endtime > starttime + INTERVAL 744 HOURS) AS late_events
    FROM maintenance_events
    WHERE aircraftregistration IS NOT NULL AND replace(airport, ' ', '') != '' AND starttime <= endtime
    GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(starttime > max(latest_end) OVER earlier + INTERVAL 24 HOURS, true) AS begins
    FROM starts
    WINDOW earlier AS (PARTITION BY airport, aircraft_id ORDER BY starttime
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
whole AS (
    SELECT airport, aircraft_id, min(starttime) AS starttime, max(latest_end) AS endtime, sum(events)::BIGINT AS events,
           sum(late_events)::BIGINT AS late_events
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY airport, aircraft_id ORDER BY starttime) AS episode FROM marked)
    GROUP BY airport, aircraft_id, episode
),
streamed AS (FROM {{stream_maintenance_episodes}} WHERE status IN ('closed', 'open'))
SELECT whole.*, count(status) AS replaced_episodes,
       (any_value(epoch_us(whole.endtime) - epoch_us(whole.starttime))
        - coalesce(sum(epoch_us(streamed.endtime) - epoch_us(streamed.starttime)), 0)) / 36e8 AS added_hours
FROM whole LEFT JOIN streamed
  ON streamed.airport = whole.airport AND streamed.aircraft_id = whole.aircraft_id
 AND streamed.starttime BETWEEN whole.starttime AND whole.endtime
WHERE late_events > 0
GROUP BY ALL
