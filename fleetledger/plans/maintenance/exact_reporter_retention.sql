WITH present AS (
    SELECT DISTINCT manufacturer, model, reporteurid, strftime(reportingdate, '%Y-%m')[:width] AS period,
           strftime(reportingdate - to_months(months), '%Y-%m')[:width] AS prior_period
    FROM postflight_reports JOIN {{listed_aircraft}} ON aircraft_id = aircraftregistration,
         (VALUES (1, 7), (12, 4)) periods(months, width)
    WHERE reporteurid IS NOT NULL AND reportingdate IS NOT NULL
),
sets AS (SELECT manufacturer, model, period, prior_period, list(reporteurid) AS members FROM present GROUP BY ALL)
SELECT later.manufacturer, later.model, later.period, later.prior_period,
       len(list_intersect(later.members, coalesce(earlier.members, []))) AS retained_estimate,
       len(later.members) - retained_estimate AS gained_estimate,
       coalesce(len(earlier.members), 0) - retained_estimate AS lost_estimate
FROM sets AS later LEFT JOIN sets AS earlier
  ON (later.manufacturer, later.model, later.prior_period) = (earlier.manufacturer, earlier.model, earlier.period)
