SELECT pulocationid::VARCHAR AS msg_key,
       concat(vendor_id, ', ', tpep_pickup_datetime, ', ', tpep_dropoff_datetime, ', ', passenger_count, ', ',
              trip_distance, ', ', payment_type, ', ', pulocationid, ', ', total_amount) AS msg_value,
       * EXCLUDE (topic, msg_offset, msg_time)
         REPLACE (trip_distance::VARCHAR::FLOAT AS trip_distance, total_amount::VARCHAR::FLOAT AS total_amount)
FROM ${rides_of_both_topics}
