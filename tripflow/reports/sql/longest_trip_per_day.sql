SELECT pickup_datetime::DATE AS pickup_date,
       max(date_diff('second', pickup_datetime, dropoff_datetime)) / 3600 AS duration_hrs
FROM fhvhv_tripdata
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
GROUP BY ALL
ORDER BY duration_hrs DESC, pickup_date
LIMIT 10
