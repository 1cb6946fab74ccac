WITH totals AS (
    SELECT label, year, 365 AS period_days, count(DISTINCT aircraft_id) AS aircraft,
           sum(COLUMNS(['airborne', 'cycles', 'cancellations', 'delays', 'lateness', 'programmed', 'other']))
    FROM {{raw_contributions}}
    WHERE kind != 'report'
    GROUP BY label, year
)
SELECT label AS manufacturer, year,
       COLUMNS(['fh', 'takeoff', 'adoss', 'adosu', 'ados', 'adis', 'du', 'dc'])::DECIMAL(18, 2),
       COLUMNS(['dyr', 'cnr'])::DECIMAL(18, 4), COLUMNS(['tdr', 'add'])::DECIMAL(18, 2)
FROM {{utilization_kpis}}
ORDER BY ALL NULLS LAST
