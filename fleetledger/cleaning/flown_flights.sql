SELECT * FROM {{screened_flights}} WHERE completed AND NOT overlapped
