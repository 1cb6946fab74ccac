SELECT *,
       aircraftregistration AS aircraft_id,
       scheduleddeparture::DATE AS date_code,
       strftime(scheduleddeparture, '%Y-%m') AS month_code,
       year(scheduleddeparture)::VARCHAR AS year,
       NOT cancelled AND actualdeparture IS NOT NULL AND actualarrival IS NOT NULL AS completed,
       CASE WHEN completed THEN least(actualdeparture, actualarrival) END AS departure,
       CASE WHEN completed THEN greatest(actualdeparture, actualarrival) END AS arrival,
       coalesce(epoch_us(arrival) - epoch_us(departure), 0) AS micros,
       epoch_us(arrival) - epoch_us(scheduledarrival) AS late,
       coalesce(late > 900000000 AND late < 21600000000, false) AS delayed
FROM flights
