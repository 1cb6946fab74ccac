SELECT * FROM {{screened_flights}} WHERE cancelled OR (completed AND NOT overlapped)
