SELECT *, rank() OVER (ORDER BY duration_seconds DESC NULLS LAST) AS duration_rank
FROM (SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS duration_seconds FROM fhvhv_tripdata)
ORDER BY duration_rank
