SELECT maintenanceid, kind, (epoch_us(endtime) - epoch_us(starttime)) / 6e7 AS duration_minutes,
       CASE WHEN shortest IS NULL THEN 'unknown_kind'
            WHEN duration_minutes IS NULL THEN 'no_duration'
            WHEN duration_minutes <= 0 OR duration_minutes < shortest THEN 'too_short'
            WHEN duration_minutes > longest THEN 'too_long' END AS problem
FROM maintenance_events
LEFT JOIN (VALUES ('Delay', 0, 60), ('Safety', 0, NULL), ('AircraftOnGround', 60, 1440), ('Maintenance', 60, 1440),
                  ('Revision', 1440, 44640)) limits(kind, shortest, longest) USING (kind)
WHERE problem IS NOT NULL
