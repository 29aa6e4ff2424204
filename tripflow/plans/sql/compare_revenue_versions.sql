WITH earlier AS (
    WITH green_tripdata AS (SELECT * FROM main.green_tripdata WHERE file_month < DATE '2020-01-01'),
         yellow_tripdata AS (SELECT * FROM main.yellow_tripdata WHERE file_month < DATE '2020-01-01')
    SELECT * EXCLUDE (avg_montly_passenger_count, avg_montly_trip_distance) FROM ${monthly_zone_revenue}
), later AS (
    SELECT * EXCLUDE (avg_montly_passenger_count, avg_montly_trip_distance) FROM ${monthly_zone_revenue}
), differing AS (
    SELECT 'old' AS side, * FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT 'new', * FROM (FROM later EXCEPT FROM earlier)
)
SELECT revenue_zone, revenue_month, service_type,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'new' THEN 'added' ELSE 'removed' END AS change_type,
       min(total_monthly_trips) FILTER (side = 'old') AS old_trips,
       min(total_monthly_trips) FILTER (side = 'new') AS new_trips,
       min(revenue_monthly_total_amount) FILTER (side = 'old') AS old_total_amount,
       min(revenue_monthly_total_amount) FILTER (side = 'new') AS new_total_amount
FROM differing
GROUP BY revenue_zone, revenue_month, service_type
