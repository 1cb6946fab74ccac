-- The KPIs of the table `totals`, whose durations are microseconds and whose period lasts period_days.
WITH means AS (
    SELECT *,
           {{nearest_integer | airborne | aircraft * 36000000}} AS fh_hundredths,
           {{nearest_integer | 100 * cycles | aircraft}} AS takeoff_hundredths,
           {{nearest_integer | programmed + other | aircraft * 864000000}} AS ados_hundredths,
           100 * period_days - ados_hundredths AS adis_hundredths
    FROM totals
)
SELECT *,
       fh_hundredths * 0.01 AS fh,
       takeoff_hundredths * 0.01 AS takeoff,
       {{nearest_integer | programmed | aircraft * 864000000}} * 0.01 AS adoss,
       {{nearest_integer | other | aircraft * 864000000}} * 0.01 AS adosu,
       ados_hundredths * 0.01 AS ados,
       adis_hundredths * 0.01 AS adis,
       {{nearest_integer | 100 * fh_hundredths | 24 * adis_hundredths}} * 0.01 AS du,
       {{nearest_integer | 100 * takeoff_hundredths | adis_hundredths}} * 0.01 AS dc,
       {{nearest_integer | 10000 * delays | cycles}} * 0.01 AS dyr,
       {{nearest_integer | 10000 * cancellations | cycles}} * 0.01 AS cnr,
       100 - {{nearest_integer | 10000 * (delays + cancellations) | cycles}} * 0.01 AS tdr,
       {{nearest_integer | lateness | delays * 600000}} AS add
FROM means
