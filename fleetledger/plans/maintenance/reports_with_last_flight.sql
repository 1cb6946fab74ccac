WITH reports AS (
    SELECT DISTINCT reportid, aircraftregistration AS aircraft_id, reportingdate
    FROM postflight_reports
    WHERE aircraftregistration IS NOT NULL AND reportingdate IS NOT NULL
)
SELECT r.*, legid, arrival, (reportingdate - arrival::DATE)::INT AS days_since
FROM reports r
ASOF LEFT JOIN (SELECT aircraft_id, arrival, max(legid) AS legid FROM {{flown_flights}} GROUP BY ALL) f
    ON f.aircraft_id = r.aircraft_id AND (reportingdate + 1)::TIMESTAMP > arrival
