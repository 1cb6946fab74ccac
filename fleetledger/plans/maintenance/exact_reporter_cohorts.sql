WITH present AS (
    SELECT DISTINCT manufacturer, model, reporteurid, date_trunc('month', reportingdate) AS active
    FROM postflight_reports JOIN {{listed_aircraft}} ON aircraft_id = aircraftregistration
    WHERE reporteurid IS NOT NULL AND reportingdate IS NOT NULL
),
careers AS (
    SELECT manufacturer, model, reporteurid, min(active) AS began, list(active) AS months FROM present GROUP BY ALL
)
SELECT manufacturer, model, strftime(began, '%Y-%m') AS first_month, later::INT AS months_later,
       count(*) AS cohort_estimate, count(*) FILTER (list_contains(months, began + to_months(later))) AS active_estimate
FROM careers, range(1, 13) t(later)
WHERE began + to_months(later) <= (SELECT max(active) FROM present)
GROUP BY ALL
