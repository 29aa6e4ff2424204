WITH texts AS (
    SELECT topic, msg_offset, try(decode(msg_value)) AS text FROM ride_json_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS ride FROM texts
), readings AS (
    SELECT *,
           [if(json_type(field) = 'VARCHAR', field ->> '$', NULL)
               FOR field IN json_extract(ride, ['vendor_id', 'store_and_fwd_flag', 'payment_type'])] AS words,
           [if(regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
               AND field >= '0001', try_cast(field AS TIMESTAMP), NULL)
               FOR field IN json_extract_string(ride, ['$.tpep_pickup_datetime[0]', '$.tpep_dropoff_datetime[0]'])]
               AS moments,
           [if(regexp_full_match(field, '-?[0-9]+(\.0)?'), try_cast(split_part(field, '.', 1) AS BIGINT), NULL)
               FOR field IN json_extract_string(
                   ride, ['passenger_count', 'rate_code_id', 'pu_location_id', 'do_location_id'])] AS wholes,
           [if(regexp_full_match(field, '-?([0-9]+|[0-9]*\.[0-9][0-9]?)'), try_cast(field AS DECIMAL(12, 2)), NULL)
               FOR field IN json_extract_string(
                   ride, ['trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                          'improvement_surcharge', 'total_amount', 'congestion_surcharge'])] AS amounts
    FROM objects
)
SELECT topic, msg_offset, ride IS NOT NULL AS is_ride,
       words[1] AS vendor_id, moments[1] AS tpep_pickup_datetime, moments[2] AS tpep_dropoff_datetime,
       try_cast(wholes[1] AS INTEGER) AS passenger_count, amounts[1] AS trip_distance,
       try_cast(wholes[2] AS INTEGER) AS rate_code_id, words[2] AS store_and_fwd_flag,
       wholes[3] AS pu_location_id, wholes[4] AS do_location_id, words[3] AS payment_type,
       amounts[2] AS fare_amount, amounts[3] AS extra, amounts[4] AS mta_tax, amounts[5] AS tip_amount,
       amounts[6] AS tolls_amount, amounts[7] AS improvement_surcharge, amounts[8] AS total_amount,
       amounts[9] AS congestion_surcharge
FROM readings
