WITH landed(source_name, registration, day) AS (
    SELECT 'flights', aircraftregistration, scheduleddeparture::DATE FROM flights
    UNION ALL SELECT 'maintenance_slots', aircraftregistration, scheduleddeparture::DATE FROM maintenance_slots
    UNION ALL SELECT 'postflight_reports', aircraftregistration, reportingdate FROM postflight_reports
)
SELECT source_name, coalesce(strftime(day, '%Y-%m'), 'unknown') AS month_code, count(*) AS row_count,
       count(DISTINCT registration) AS aircraft, min(day) AS first_day, max(day) AS last_day
FROM landed
GROUP BY ALL
