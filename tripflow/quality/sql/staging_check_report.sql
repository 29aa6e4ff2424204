WITH staged AS (SELECT 'stg_' || lower(service_type) || '_trips' AS model, * FROM ${staged_taxi_trips}),
violations (model, check_name, column_name) AS (
    SELECT model, 'unique', 'tripid' FROM staged WHERE tripid IS NOT NULL GROUP BY model, tripid HAVING count(*) > 1
    UNION ALL
    SELECT model, 'not_null', 'tripid' FROM staged WHERE tripid IS NULL
    UNION ALL
    SELECT 'stg_' || lower(service_type) || '_trips', 'relationships', column_name FROM ${orphan_trip_locations}
    UNION ALL
    SELECT 'stg_' || lower(service_type) || '_trips', 'accepted_values', 'payment_type' FROM ${invalid_payment_types}
), declared (model, check_name, column_name, severity) AS (
    VALUES ('stg_green_trips', 'unique', 'tripid', 'warn'),
           ('stg_green_trips', 'not_null', 'tripid', 'warn'),
           ('stg_green_trips', 'relationships', 'pickup_locationid', 'warn'),
           ('stg_green_trips', 'relationships', 'dropoff_locationid', 'error'),
           ('stg_green_trips', 'accepted_values', 'payment_type', 'warn'),
           ('stg_yellow_trips', 'unique', 'tripid', 'warn'),
           ('stg_yellow_trips', 'not_null', 'tripid', 'warn'),
           ('stg_yellow_trips', 'relationships', 'pickup_locationid', 'warn'),
           ('stg_yellow_trips', 'relationships', 'dropoff_locationid', 'warn'),
           ('stg_yellow_trips', 'accepted_values', 'payment_type', 'warn')
)
SELECT declared.*, count(violations.model) AS failures, if(failures = 0, 'pass', severity) AS status
FROM declared LEFT JOIN violations USING (model, check_name, column_name)
GROUP BY declared.model, declared.check_name, declared.column_name, severity
