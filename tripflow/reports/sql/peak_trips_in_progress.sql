-- The number under way can only rise at a pickup, so a day's peak lies at one of them or at midnight.
WITH trips AS (
    SELECT * FROM fhvhv_tripdata WHERE date_diff('second', pickup_datetime, dropoff_datetime) BETWEEN 1 AND 86400
), instants AS (
    SELECT DISTINCT hvfhs_license_num, unnest([pickup_datetime, dropoff_datetime::DATE::TIMESTAMP]) AS instant
    FROM trips
), under_way AS (
    SELECT instants.hvfhs_license_num, instant::DATE AS trip_date, count(*) AS peak_trips, instant AS peak_time
    FROM instants
    JOIN trips ON trips.hvfhs_license_num IS NOT DISTINCT FROM instants.hvfhs_license_num
              AND pickup_datetime <= instant AND instant < dropoff_datetime
    GROUP BY ALL
)
SELECT * FROM under_way
QUALIFY row_number() OVER (PARTITION BY hvfhs_license_num, trip_date ORDER BY peak_trips DESC, peak_time) = 1
