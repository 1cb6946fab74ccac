SELECT aircraftregistration AS aircraft_id,
       scheduleddeparture AS slot_start,
       scheduledarrival AS slot_end,
       coalesce(programmed, false) AS planned,
       strftime(scheduleddeparture, '%Y-%m') AS month_code,
       year(scheduleddeparture)::VARCHAR AS year,
       if(planned, epoch_us(slot_end) - epoch_us(slot_start), 0) AS programmed_micros,
       if(planned, 0, epoch_us(slot_end) - epoch_us(slot_start)) AS other_micros
FROM maintenance_slots
