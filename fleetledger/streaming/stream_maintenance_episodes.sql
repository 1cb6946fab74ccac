WITH judged AS (
    SELECT airport, aircraftregistration AS aircraft_id, starttime, endtime,
           CASE WHEN aircraft_id IS NULL OR airport IS NULL OR replace(airport, ' ', '') = ''
                     OR starttime IS NULL OR endtime IS NULL OR endtime < starttime THEN 'invalid'
                WHEN endtime > starttime + INTERVAL 744 HOURS THEN 'late' ELSE 'accepted' END AS status
    FROM maintenance_events
),
starts AS (
    SELECT airport, aircraft_id, starttime, max(endtime) AS endtime, count(*) AS events
    FROM judged
    WHERE status = 'accepted'
    GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(starttime > max(endtime) OVER earlier + INTERVAL 24 HOURS, true) AS begins
    FROM starts
    WINDOW earlier AS (PARTITION BY airport, aircraft_id ORDER BY starttime
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT if((SELECT max(starttime) FROM starts) > max(endtime) + INTERVAL 768 HOURS, 'closed', 'open') AS status,
       airport, aircraft_id, min(starttime) AS starttime, max(endtime) AS endtime, sum(events)::BIGINT AS events
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY airport, aircraft_id ORDER BY starttime) AS episode FROM marked)
GROUP BY airport, aircraft_id, episode
UNION ALL
SELECT status, airport, aircraft_id, starttime, endtime, 1 FROM judged WHERE status != 'accepted'
