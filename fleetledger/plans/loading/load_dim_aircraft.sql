SELECT * FROM {{listed_aircraft}}
