SELECT row_number() OVER (ORDER BY trip_distance DESC NULLS LAST, trip)::INTEGER AS place, *
FROM green_tripdata AS trip
QUALIFY place <= 5
