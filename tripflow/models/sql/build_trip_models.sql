WITH sizes (model, stored_as, row_count) AS (
    SELECT 'stg_green_trips', 'view', count(*) FROM ${stg_green_trips}
    UNION ALL SELECT 'stg_yellow_trips', 'view', count(*) FROM ${stg_yellow_trips}
    UNION ALL SELECT 'stg_fhv_trips', 'view', count(*) FROM fhv_tripdata
    UNION ALL SELECT 'dim_zones', 'table', count(*) FROM zone_lookup
    UNION ALL SELECT 'fact_trips', 'table', count(*) FROM ${fact_trips}
    UNION ALL SELECT 'fact_fhv_trips', 'table', count(*) FROM ${fact_fhv_trips}
    UNION ALL SELECT 'monthly_zone_revenue', 'table', count(*) FROM ${monthly_zone_revenue}
)
SELECT model, stored_as, row_count,
       count(*) FILTER (status = 'warn') AS warnings,
       count(*) FILTER (status = 'error') AS errors
FROM sizes LEFT JOIN ${staging_check_report} AS report USING (model)
GROUP BY ALL
