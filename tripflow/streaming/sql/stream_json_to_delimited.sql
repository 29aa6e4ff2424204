SELECT topic, pu_location_id::VARCHAR AS msg_key,
       concat(try_cast(regexp_extract(vendor_id, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT), ', ',
              tpep_pickup_datetime, ', ', tpep_dropoff_datetime, ', ', passenger_count, ', ', trip_distance, ', ',
              try_cast(regexp_extract(payment_type, '^(-?[0-9]+)(\.0)?$', 1) AS INTEGER), ', ',
              pu_location_id, ', ', total_amount) AS msg_value,
       msg_time
FROM ${stream_decode_json_rides} AS rides JOIN ride_json_messages USING (topic, msg_offset)
WHERE is_ride AND topic IN ('rides_green', 'rides_fhv')
