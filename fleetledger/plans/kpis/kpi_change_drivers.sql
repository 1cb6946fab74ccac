WITH model_years AS (
    SELECT manufacturer, model, month_code[:4]::INT AS year, sum(flight_cycles) AS cycles,
           sum(delays) AS dyr, sum(cancellations) AS cnr, coalesce(sum(logbook_entries), 0) AS rrc
    FROM (FROM {{load_fact_flight_monthly}} UNION ALL BY NAME FROM {{load_fact_logbook}})
    JOIN {{listed_aircraft}} USING (aircraft_id)
    GROUP BY ALL
    HAVING cycles > 0
),
rates AS (
    SELECT manufacturer, model, year, kpi, 100 * counted / cycles AS rate,
           cycles / sum(cycles) OVER (PARTITION BY manufacturer, year, kpi) AS share
    FROM (UNPIVOT model_years ON dyr, cnr, rrc INTO NAME kpi VALUE counted)
),
prior_rates AS (SELECT manufacturer, model, year + 1 AS year, kpi, rate AS prior_rate, share AS prior_share FROM rates)
SELECT manufacturer, model, year::VARCHAR AS year, kpi, rate, prior_rate,
       coalesce(share, 0) AS cycle_share, coalesce(prior_share, 0) AS prior_cycle_share,
       coalesce((rate - prior_rate) * (cycle_share + prior_cycle_share) / 2, 0) AS rate_effect,
       (cycle_share - prior_cycle_share) * list_avg([rate, prior_rate]) AS mix_effect
FROM (FROM rates FULL JOIN prior_rates USING (manufacturer, model, year, kpi))
SEMI JOIN (SELECT manufacturer, year FROM rates INTERSECT SELECT manufacturer, year FROM prior_rates)
    USING (manufacturer, year)
