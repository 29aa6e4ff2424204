-- The times and locations of the raw trips of all four services, with their duration.
SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS seconds
FROM (
    SELECT service, pickup_datetime, dropoff_datetime, pulocationid, dolocationid FROM ${taxi_trips}
    UNION ALL SELECT 'fhv', pickup_datetime, dropoff_datetime, pulocationid, dolocationid FROM fhv_tripdata
    UNION ALL SELECT 'fhvhv', pickup_datetime, dropoff_datetime, pulocationid, dolocationid FROM fhvhv_tripdata
)
