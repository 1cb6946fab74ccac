SELECT manufacturer, count(*) AS aircraft, count(DISTINCT model) AS models,
       list(aircraft_id ORDER BY aircraft_id) AS registrations
FROM {{listed_aircraft}}
GROUP BY ALL
