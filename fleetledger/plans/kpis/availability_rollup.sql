SELECT entity_level, manufacturer, entity, period,
       COLUMNS(['adoss', 'adosu', 'ados', 'adis', 'du', 'dc'])::DECIMAL(10, 2)
FROM {{entity_period_kpis}}
