SELECT aircraft_id, model, manufacturer, min(delivered) OVER (PARTITION BY aircraft_id) AS first_delivered,
       delivered AS last_delivered, delivered = max(delivered) OVER () AS is_current
FROM {{ingest_aircraft_csv}}
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY aircraft_id ORDER BY delivered DESC, lineid DESC) = 1
