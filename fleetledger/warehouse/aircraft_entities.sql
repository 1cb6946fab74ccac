-- Each listed aircraft once per level of the hierarchy.
SELECT aircraft_id, manufacturer, unnest(['aircraft', 'model', 'manufacturer']) AS entity_level,
       unnest([aircraft_id, model, manufacturer]) AS entity
FROM {{listed_aircraft}}
