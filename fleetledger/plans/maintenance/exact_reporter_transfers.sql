WITH present AS (
    SELECT DISTINCT manufacturer, model, reporteurid, date_trunc('month', reportingdate) AS month
    FROM postflight_reports JOIN {{listed_aircraft}} ON aircraft_id = aircraftregistration
    WHERE reporteurid IS NOT NULL AND reportingdate IS NOT NULL
),
compared AS (
    SELECT manufacturer, model, reporteurid, month + to_months(ahead) AS judged,
           bool_or(ahead = 0) AS is_here, bool_or(ahead = 1) AS was_here
    FROM present, (VALUES (0), (1)) steps(ahead)
    GROUP BY ALL
),
placed AS (
    SELECT *, bool_or(is_here) OVER fleet AS is_anywhere, bool_or(was_here) OVER fleet AS was_anywhere
    FROM compared
    WHERE judged <= (SELECT max(month) FROM present)
    WINDOW fleet AS (PARTITION BY reporteurid, judged)
)
SELECT manufacturer, model, strftime(judged, '%Y-%m') AS month_code,
       count(*) FILTER (NOT was_here AND was_anywhere) AS moved_in_estimate,
       count(*) FILTER (NOT was_anywhere) AS joined_estimate,
       count(*) FILTER (NOT is_here AND is_anywhere) AS moved_out_estimate,
       count(*) FILTER (NOT is_anywhere) AS left_estimate
FROM placed
GROUP BY ALL
