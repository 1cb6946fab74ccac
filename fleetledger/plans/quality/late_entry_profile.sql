WITH entries(source_name, day, entered) AS (
    SELECT 'flights', scheduleddeparture::DATE, recordedat::DATE FROM flights
    UNION ALL SELECT 'maintenance_slots', scheduleddeparture::DATE, recordedat::DATE FROM maintenance_slots
    UNION ALL SELECT 'postflight_reports', reportingdate, recordedat::DATE FROM postflight_reports
)
SELECT source_name, strftime(day, '%Y-%m') AS month_code, count(*) AS row_count,
       count(*) FILTER (date_trunc('month', entered) > date_trunc('month', day)) AS after_month_end,
       list_sort(list(entered - day))[(99 * count(*) + 99) // 100]::INT AS p99_lag_days,
       max(entered - day)::INT AS max_lag_days
FROM entries
WHERE day IS NOT NULL
GROUP BY 1, 2
