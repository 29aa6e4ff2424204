SELECT pickup_locationid, dropoff_locationid, count(*) AS trips,
       list_sort(list(seconds))[(trips + 1) // 2] AS median_seconds,
       list_sort(list(seconds))[(9 * trips + 9) // 10] AS p90_seconds
FROM (SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS seconds FROM ${fact_fhv_trips})
WHERE seconds > 0
GROUP BY pickup_locationid, dropoff_locationid
