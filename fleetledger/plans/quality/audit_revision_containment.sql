WITH events AS (
    SELECT *, row_number() OVER () AS line FROM maintenance_events
    WHERE aircraftregistration IS NOT NULL AND starttime < endtime
), pairs AS (
    SELECT t.line, t.maintenanceid, t.aircraftregistration AS aircraft_id, t.starttime,
           r.starttime <= t.starttime AND r.endtime >= t.endtime AS holds, r.airport != t.airport AS elsewhere
    FROM (FROM events WHERE kind = 'Maintenance') t
    LEFT JOIN (FROM events WHERE kind = 'Revision') r
        ON r.aircraftregistration = t.aircraftregistration AND r.starttime < t.endtime AND r.endtime > t.starttime
)
SELECT maintenanceid, aircraft_id, starttime,
       count(*) FILTER (holds) > 0 AS inside_revision,
       count(*) FILTER (holds AND elsewhere) > 0 AS airport_conflict,
       count(*) FILTER (NOT holds) > 0 AS partial_overlap
FROM pairs
GROUP BY line, maintenanceid, aircraft_id, starttime
