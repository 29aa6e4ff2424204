SELECT wanted.passenger_count, count(trip.passenger_count) AS trips
FROM (VALUES (2), (3)) AS wanted (passenger_count)
LEFT JOIN green_tripdata AS trip
       ON trip.passenger_count = wanted.passenger_count AND lpep_pickup_datetime::DATE = DATE '2019-01-01'
GROUP BY ALL
