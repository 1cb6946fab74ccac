WITH clean AS {{clean_flights}},
recovered AS (
    SELECT suggestion AS aircraft_id, strftime(reportingdate, '%Y-%m') AS month_code, reporteurid AS reporteur_id,
           count(*) AS more
    FROM postflight_reports JOIN {{suggest_registration_fixes}} USING (aircraftregistration)
    WHERE suggestion IS NOT NULL AND aircraftregistration NOT IN (SELECT aircraftregistration FROM flights)
      AND reporteurid IS NOT NULL AND reporteurclass IS NOT NULL
      AND reportingdate BETWEEN (SELECT min(date_code) FROM clean) AND (SELECT max(date_code) FROM clean)
    GROUP BY ALL
)
SELECT aircraft_id, month_code, reporteur_id, coalesce(logbook_entries, 0)::INT AS old_entries,
       (coalesce(logbook_entries, 0) + more)::INT AS new_entries
FROM recovered LEFT JOIN {{load_fact_logbook}} USING (aircraft_id, month_code, reporteur_id)
WHERE month_code IN (SELECT month_code FROM clean)
