WITH usable AS (
    SELECT * FROM (SELECT DISTINCT * FROM work_orders) JOIN {{listed_aircraft}} ON aircraft_id = aircraftregistration
    WHERE reportingdate IS NOT NULL AND (executiondate IS NULL OR executiondate >= reportingdate)
), days AS (
    SELECT unnest(generate_series(min(reportingdate), max(reportingdate), INTERVAL 1 DAY))::DATE AS date_code
    FROM usable
)
SELECT manufacturer, date_code,
       count(*) FILTER (reportingdate = date_code) AS raised,
       count(*) FILTER (executiondate = date_code) AS done,
       count(*) FILTER (reportingdate <= date_code AND (executiondate IS NULL OR executiondate > date_code)) AS backlog
FROM usable, days
GROUP BY manufacturer, date_code
