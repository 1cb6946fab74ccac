WITH days AS (
    SELECT DISTINCT manufacturer, model, aircraft_id, slot_start::DATE AS day
    FROM {{measured_slots}} JOIN {{listed_aircraft}} USING (aircraft_id)
    WHERE NOT planned
), spells AS (
    SELECT *, lead(day) OVER (PARTITION BY aircraft_id ORDER BY day) AS next_day,
           coalesce(next_day, max(day) OVER ()) - day AS length
    FROM days
), steps AS (
    SELECT manufacturer, model, spell_days, count(*) AS at_risk,
           count(next_day) FILTER (length = spell_days) AS failures
    FROM (SELECT DISTINCT manufacturer, model, length::INT AS spell_days FROM spells WHERE next_day IS NOT NULL)
    JOIN spells USING (manufacturer, model)
    WHERE length >= spell_days
    GROUP BY manufacturer, model, spell_days
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY manufacturer, model ORDER BY spell_days) AS survival
FROM steps
