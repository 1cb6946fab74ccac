SELECT *,
       lead(legid) OVER rotation AS next_legid,
       lead(departure) OVER rotation AS next_departure,
       coalesce(lead(departure) OVER rotation < arrival, false) AS overlapped
FROM {{repaired_flights}}
WINDOW rotation AS (PARTITION BY aircraft_id, completed ORDER BY departure, legid)
