SELECT aircraft_id, month_code, reporteur_id, count(*)::INT AS logbook_entries
FROM {{kept_reports}}
WHERE month_code IN (SELECT month_code FROM {{clean_flights}})
GROUP BY ALL
