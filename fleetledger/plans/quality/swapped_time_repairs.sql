SELECT legid, aircraftregistration AS aircraft_id, actualarrival AS repaired_departure,
       actualdeparture AS repaired_arrival, (epoch_us(actualdeparture) - epoch_us(actualarrival)) / 36e8 AS flight_hours
FROM flights
WHERE NOT cancelled AND actualdeparture > actualarrival
