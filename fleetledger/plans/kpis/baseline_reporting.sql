WITH raw AS {{raw_contributions}},
filed AS (SELECT label, year, count(*) AS reports FROM raw WHERE kind = 'report' GROUP BY ALL),
flying AS (
    SELECT label, year, sum(airborne) AS airborne, sum(cycles) AS cycles FROM raw WHERE kind = 'flight' GROUP BY ALL
)
SELECT label AS manufacturer, year,
       {{per_thousand_hours | reports | airborne}}::DECIMAL(18, 3) AS rrh,
       {{per_hundred_cycles | reports | cycles}}::DECIMAL(18, 2) AS rrc
FROM filed JOIN flying USING (label, year)
ORDER BY ALL NULLS LAST
