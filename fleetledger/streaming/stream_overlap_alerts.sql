SELECT legid, aircraft_id, departure, arrival FROM {{screened_flights}} WHERE overlapped
