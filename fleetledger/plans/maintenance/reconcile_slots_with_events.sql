WITH spans AS (
    SELECT aircraftregistration AS aircraft_id, scheduleddeparture AS since, scheduledarrival AS until, true AS booked
    FROM maintenance_slots WHERE aircraft_id IS NOT NULL AND since < until
    UNION ALL
    SELECT aircraftregistration, starttime, endtime, false
    FROM maintenance_events WHERE aircraftregistration IS NOT NULL AND starttime < endtime
), cuts AS (
    SELECT DISTINCT aircraft_id,
           unnest([since, until] || generate_series(date_trunc('month', since)::TIMESTAMP, until, INTERVAL 1 MONTH)) AS cut
    FROM spans
), pieces AS (
    SELECT aircraft_id, cut, epoch_us(lead(cut) OVER (PARTITION BY aircraft_id ORDER BY cut)) - epoch_us(cut) AS micros
    FROM cuts
), covered AS (
    SELECT pieces.*, bool_or(booked) AS by_slot, bool_or(NOT booked) AS by_event
    FROM pieces JOIN spans USING (aircraft_id) WHERE since <= cut AND cut < until
    GROUP BY ALL
)
SELECT aircraft_id, strftime(cut, '%Y-%m') AS month_code,
       sum(IF(by_slot AND by_event, micros, 0)) / 864e8 AS agreed_days,
       sum(IF(by_event, 0, micros)) / 864e8 AS slot_only_days,
       sum(IF(by_slot, 0, micros)) / 864e8 AS event_only_days
FROM covered
GROUP BY ALL
