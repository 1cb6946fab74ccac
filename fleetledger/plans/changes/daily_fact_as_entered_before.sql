WITH entered AS (FROM flights WHERE recordedat < $1)
SELECT * FROM (WITH flights AS (FROM entered) SELECT * FROM {{load_fact_flight_daily}})
