WITH trips AS (
    SELECT 'green' AS service, file_month, to_json(trip) AS trip FROM green_tripdata AS trip
    UNION ALL SELECT 'yellow', file_month, to_json(trip) FROM yellow_tripdata AS trip
    UNION ALL SELECT 'fhv', file_month, to_json(trip) FROM fhv_tripdata AS trip
), cells AS (
    SELECT service, file_month, unnest(json_keys(trip)) AS column_name, unnest(json_type(trip, '$.*')) AS kind
    FROM trips
)
SELECT service, file_month, column_name, count(*) FILTER (kind = 'NULL') AS null_count,
       null_count / count(*) AS null_share,
       null_share - lag(null_share) OVER (PARTITION BY service, column_name ORDER BY file_month) AS share_change
FROM cells
WHERE column_name <> 'file_month'
GROUP BY service, file_month, column_name
