WITH calendar AS {{load_date_snowflake}}
SELECT 'dim_aircraft' AS table_name, count(*) AS row_count, NULL::BIGINT AS control_total FROM aircraft_lookup
UNION ALL SELECT 'dim_date', count(*), NULL FROM calendar
UNION ALL SELECT 'dim_month', count(DISTINCT month_code), NULL FROM calendar
UNION ALL SELECT 'dim_reporteur', count(*), NULL FROM {{load_dim_reporteur}}
UNION ALL SELECT 'fact_flight_daily', count(*), coalesce(sum(flight_cycles), 0)::BIGINT FROM {{load_fact_flight_daily}}
UNION ALL SELECT 'fact_flight_monthly', count(*), coalesce(sum(flight_cycles), 0)::BIGINT
          FROM {{load_fact_flight_monthly}}
UNION ALL SELECT 'fact_logbook', count(*), coalesce(sum(logbook_entries), 0)::BIGINT FROM {{load_fact_logbook}}
UNION ALL SELECT 'rejects_overlap', count(*), NULL FROM {{overlap_reject_log}}
UNION ALL SELECT 'rejects_aircraft', count(*), NULL FROM {{unknown_aircraft_reject_log}}
