WITH marked AS (
    SELECT *, coalesce(delayed AND lag(delayed) OVER legs
                       AND lag(arrival) OVER legs > scheduleddeparture - INTERVAL 30 MINUTE, false) AS knock_on
    FROM {{flown_flights}}
    WINDOW legs AS (PARTITION BY aircraft_id ORDER BY departure, legid)
), numbered AS (
    SELECT *, count(*) FILTER (NOT knock_on) OVER (PARTITION BY aircraft_id ORDER BY departure, legid) AS run
    FROM marked
)
SELECT first(legid ORDER BY departure, legid) AS root_legid, aircraft_id,
       last(legid ORDER BY departure, legid) AS last_legid, count(*) - 1 AS inherited_flights,
       sum(late) FILTER (NOT knock_on) / 6e7 AS root_minutes, sum(late) FILTER (knock_on) / 6e7 AS inherited_minutes
FROM numbered
GROUP BY aircraft_id, run HAVING count(*) > 1
