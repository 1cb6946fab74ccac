SELECT aircraft_id, month_code, reporteur_id, reporteurclass, count(*) AS logbook_entries
FROM {{kept_reports}}
GROUP BY ALL
