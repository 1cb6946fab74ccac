WITH checks(rule_name, bad_value, passes) AS (
    SELECT 'subsystem', subsystem, regexp_full_match(subsystem, '[0-9]{4}') FROM maintenance_events
    UNION ALL SELECT 'delaycode', delaycode, regexp_full_match(delaycode, '[0-9]{2}') FROM operation_interruptions
    UNION ALL SELECT 'reporteurclass', reporteurclass, reporteurclass IN ('PIREP', 'MAREP') FROM postflight_reports
    UNION ALL SELECT 'melcategory', melcategory, melcategory IN ('A', 'B', 'C', 'D')
              FROM work_orders WHERE kind = 'TechnicalLogBook'
    UNION ALL SELECT 'airport', airport, replace(airport, ' ', '') != '' FROM maintenance_events
)
SELECT rule_name, bad_value, count(*) AS row_count, checked_rows
FROM (SELECT *, count(*) OVER (PARTITION BY rule_name) AS checked_rows FROM checks)
WHERE passes IS NOT TRUE
GROUP BY ALL
