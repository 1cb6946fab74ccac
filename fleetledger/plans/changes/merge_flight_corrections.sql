WITH winners AS (
    SELECT * FROM flight_corrections
    WHERE deleted OR (aircraftregistration IS NOT NULL AND cancelled IS NOT NULL
                      AND scheduleddeparture IS NOT NULL AND scheduledarrival IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY legid ORDER BY changedat DESC, changeid DESC) = 1
)
SELECT legid, aircraftregistration, scheduleddeparture, scheduledarrival, actualdeparture, actualarrival, cancelled,
       delaycode, changeid
FROM (SELECT * FROM flights WHERE legid NOT IN (SELECT legid FROM winners)
      UNION ALL BY NAME
      SELECT * FROM winners WHERE NOT deleted)
