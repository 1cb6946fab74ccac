WITH entities AS {{aircraft_entities}},
filed AS (
    SELECT entity_level, manufacturer, entity, airport_code, sum(logbook_entries)::BIGINT AS reports
    FROM {{load_fact_logbook}} JOIN {{load_dim_reporteur}} USING (reporteur_id) JOIN entities USING (aircraft_id)
    WHERE type = 'MAREP'
    GROUP BY ALL
), flying AS (
    SELECT entity_level, manufacturer, entity, sum(flight_hours * 3600000000) AS airborne, sum(flight_cycles) AS cycles
    FROM {{load_fact_flight_monthly}} JOIN entities USING (aircraft_id)
    GROUP BY ALL
)
SELECT filed.*,
       {{per_thousand_hours | reports | airborne}}::DECIMAL(18, 3) AS mrrh,
       {{per_hundred_cycles | reports | cycles}}::DECIMAL(18, 2) AS mrrc
FROM filed LEFT JOIN flying USING (entity_level, manufacturer, entity)
