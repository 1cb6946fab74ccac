WITH new AS (SELECT * EXCLUDE (changeid) FROM {{merge_flight_corrections}}),
old AS (
    SELECT legid, aircraftregistration, scheduleddeparture, scheduledarrival, actualdeparture, actualarrival, cancelled,
           delaycode
    FROM flights
)
SELECT legid, 'old' AS side, if(legid IN (SELECT legid FROM new), 'changed', 'removed') AS difference, * EXCLUDE (legid)
FROM (FROM old EXCEPT ALL FROM new)
UNION ALL
SELECT legid, 'new', if(legid IN (SELECT legid FROM old), 'changed', 'added'), * EXCLUDE (legid)
FROM (FROM new EXCEPT ALL FROM old)
