-- The peak is reached at midnight or when some slot starts, so the aircraft down at those instants are counted.
WITH slots AS (
    SELECT *, unnest(range(date_trunc('day', slot_start), slot_end, INTERVAL 1 DAY)) AS midnight
    FROM {{measured_slots}} JOIN {{listed_aircraft}} USING (aircraft_id)
    WHERE slot_start < slot_end
), instants AS (
    SELECT manufacturer, midnight, instant, count(DISTINCT aircraft_id) AS that_day,
           count(DISTINCT aircraft_id) FILTER (slot_start <= instant AND instant < slot_end) AS that_instant
    FROM (SELECT DISTINCT manufacturer, midnight, greatest(slot_start, midnight) AS instant FROM slots)
    JOIN slots USING (manufacturer, midnight)
    GROUP BY ALL
)
SELECT manufacturer, midnight::DATE AS date_code, max(that_day) AS aircraft_down, max(that_instant) AS peak_down
FROM instants
GROUP BY ALL
