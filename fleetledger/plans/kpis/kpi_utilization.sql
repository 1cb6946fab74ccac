SELECT manufacturer, period AS year,
       COLUMNS(['fh', 'takeoff', 'adoss', 'adosu', 'ados', 'adis', 'du', 'dc'])::DECIMAL(10, 2),
       COLUMNS(['dyr', 'cnr'])::DECIMAL(10, 4), COLUMNS(['tdr', 'add'])::DECIMAL(10, 2)
FROM {{entity_period_kpis}}
WHERE entity_level = 'manufacturer' AND length(period) = 4
ORDER BY 1, 2
