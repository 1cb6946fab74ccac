SELECT coalesce(month_code, 'unknown') AS month_code, outcome, count(*) AS reports,
       first_day AS first_flight_day, last_day AS last_flight_day
FROM {{screened_reports}}
GROUP BY ALL
