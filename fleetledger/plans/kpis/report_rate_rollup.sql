WITH filed AS (
    SELECT entity_level, manufacturer, entity, period, sum(reports) AS everyone,
           sum(if(role = 'PIREP', reports, 0)) AS pilots, sum(if(role = 'MAREP', reports, 0)) AS mechanics
    FROM {{entity_period_reports}}
    GROUP BY ALL
)
SELECT entity_level, manufacturer, entity, period,
       {{per_thousand_hours | everyone | airborne}}::DECIMAL(18, 3) AS rrh,
       {{per_hundred_cycles | everyone | cycles}}::DECIMAL(18, 2) AS rrc,
       {{per_thousand_hours | pilots | airborne}}::DECIMAL(18, 3) AS prrh,
       {{per_hundred_cycles | pilots | cycles}}::DECIMAL(18, 2) AS prrc,
       {{per_thousand_hours | mechanics | airborne}}::DECIMAL(18, 3) AS mrrh,
       {{per_hundred_cycles | mechanics | cycles}}::DECIMAL(18, 2) AS mrrc
FROM filed JOIN {{entity_period_kpis}} USING (entity_level, manufacturer, entity, period)
WHERE cycles > 0
