SELECT f.aircraft_id, f.year, count(*) AS completed, count(*) FILTER (f.overlapped) AS overlapped,
       count(twin.legid) AS entered_twice, sum(f.micros) / 36e8 AS completed_hours,
       sum(if(f.overlapped, f.micros, 0)) / 36e8 AS overlapped_hours,
       avg(if(f.overlapped AND twin.legid IS NULL, 1, 0)) AS conflict_share
FROM {{screened_flights}} f
LEFT JOIN {{repaired_flights}} twin
    ON twin.legid = if(f.overlapped, f.next_legid, NULL) AND twin.departure = f.departure AND twin.arrival = f.arrival
WHERE f.completed
GROUP BY f.aircraft_id, f.year HAVING bool_or(f.overlapped)
