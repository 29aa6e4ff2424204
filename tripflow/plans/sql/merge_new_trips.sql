-- A full rebuild, compared with a build from the files before 2020.
WITH old_green AS (SELECT * FROM green_tripdata WHERE file_month < DATE '2020-01-01'),
old_yellow AS (SELECT * FROM yellow_tripdata WHERE file_month < DATE '2020-01-01'),
first_build AS (
    WITH green_tripdata AS (FROM old_green), yellow_tripdata AS (FROM old_yellow)
    SELECT * FROM ${staged_taxi_trips}
)
SELECT rebuilt.*,
       CASE WHEN first_build.tripid IS NULL THEN 'inserted'
            WHEN first_build.file_month <> rebuilt.file_month THEN 'updated'
            ELSE 'kept'
       END AS outcome
FROM ${staged_taxi_trips} AS rebuilt LEFT JOIN first_build USING (service_type, tripid)
