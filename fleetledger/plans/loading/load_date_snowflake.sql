SELECT DISTINCT date_code, month_code, year::INT AS year FROM {{clean_flights}}
