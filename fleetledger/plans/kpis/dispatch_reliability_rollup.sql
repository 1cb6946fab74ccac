SELECT entity_level, manufacturer, entity, period,
       COLUMNS(['dyr', 'cnr'])::DECIMAL(18, 4), COLUMNS(['tdr', 'add'])::DECIMAL(18, 2)
FROM {{entity_period_kpis}}
WHERE cycles + cancellations > 0
