SELECT * EXCLUDE (msg_time)
         REPLACE (trip_distance::VARCHAR::FLOAT AS trip_distance, total_amount::VARCHAR::FLOAT AS total_amount)
FROM ${delimited_rides}
