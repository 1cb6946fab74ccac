SELECT manufacturer, period AS year,
       {{per_thousand_hours | sum(reports) | airborne}}::DECIMAL(10, 3) AS rrh,
       {{per_hundred_cycles | sum(reports) | cycles}}::DECIMAL(10, 2) AS rrc
FROM {{entity_period_reports}} JOIN {{entity_period_kpis}} USING (entity_level, manufacturer, entity, period)
WHERE entity_level = 'manufacturer' AND length(period) = 4
GROUP BY manufacturer, period, airborne, cycles
ORDER BY ALL
