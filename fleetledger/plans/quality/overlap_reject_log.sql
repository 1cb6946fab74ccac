SELECT legid, aircraft_id, departure AS removed_departure, next_legid, next_departure
FROM {{screened_flights}}
WHERE overlapped
