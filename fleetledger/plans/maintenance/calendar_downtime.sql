-- Time is cut at every slot bound and month start; a piece is down if some slot covers it.
WITH slots AS (FROM {{measured_slots}} WHERE aircraft_id IS NOT NULL AND slot_start < slot_end),
cuts AS (
    SELECT DISTINCT aircraft_id,
           unnest([slot_start, slot_end] || range(date_trunc('month', slot_start), slot_end, INTERVAL 1 MONTH)) AS since
    FROM slots
), pieces AS (
    SELECT *, epoch_us(lead(since) OVER (PARTITION BY aircraft_id ORDER BY since)) - epoch_us(since) AS micros FROM cuts
), covered AS (
    SELECT p.*, bool_or(NOT planned) AS unprogrammed
    FROM pieces p JOIN slots s ON s.aircraft_id = p.aircraft_id AND slot_start <= since AND since < slot_end
    GROUP BY ALL
)
SELECT aircraft_id, strftime(since, '%Y-%m') AS month_code, sum(micros) / 864e8 AS down_days,
       sum(if(unprogrammed, micros, 0)) / 864e8 AS unprogrammed_days
FROM covered
GROUP BY ALL
