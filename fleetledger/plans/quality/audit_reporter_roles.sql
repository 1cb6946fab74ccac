WITH judged AS (
    SELECT *, if(reporteurid IN (SELECT reporteurid FROM maintenance_personnel), 'MAREP', 'PIREP') AS expected_class
    FROM postflight_reports
    WHERE reporteurid IS NOT NULL
)
SELECT reporteurid AS reporteur_id, expected_class, count(*) AS reports, count(*) FILTER (wrong) AS contradicting,
       min(reportingdate) FILTER (wrong) AS first_day, max(reportingdate) FILTER (wrong) AS last_day
FROM (SELECT *, reporteurclass IS DISTINCT FROM expected_class AS wrong FROM judged)
GROUP BY ALL HAVING contradicting > 0
