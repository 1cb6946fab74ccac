SELECT entity_level, manufacturer, entity, period, type AS role, sum(logbook_entries) AS reports
FROM (SELECT *, unnest([month_code, left(month_code, 4)]) AS period FROM {{load_fact_logbook}})
JOIN {{load_dim_reporteur}} USING (reporteur_id)
JOIN {{aircraft_entities}} USING (aircraft_id)
GROUP BY ALL
