SELECT aircraft_id, strftime(reportingdate, '%Y-%m') AS month_code, reporteurclass AS role,
       count(DISTINCT reportid) AS reports
FROM postflight_reports JOIN {{listed_aircraft}} ON aircraft_id = aircraftregistration
WHERE reportingdate IS NOT NULL AND reporteurid IS NOT NULL AND reporteurclass IS NOT NULL
GROUP BY ALL
