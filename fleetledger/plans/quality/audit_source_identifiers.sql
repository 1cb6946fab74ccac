WITH identified(table_name, identifier, content) AS (
    SELECT 'work_packages', workpackageid::VARCHAR, to_json(t) FROM work_packages t
    UNION ALL SELECT 'work_orders', workorderid::VARCHAR, to_json(t) FROM work_orders t
    UNION ALL SELECT 'maintenance_events', maintenanceid::VARCHAR, to_json(t) FROM maintenance_events t
    UNION ALL SELECT 'operation_interruptions', maintenanceid::VARCHAR, to_json(t) FROM operation_interruptions t
    UNION ALL SELECT 'attachments', filename, to_json(t) FROM attachments t
)
SELECT table_name, identifier, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM identified
GROUP BY ALL HAVING count(*) > 1
