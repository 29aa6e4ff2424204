-- Every delimited message with its eight fields, the amounts exact.
WITH split AS (
    SELECT topic, msg_offset, msg_time, string_split(decode(msg_value), ', ') AS fields FROM ride_messages
), readings AS (
    SELECT *,
           [if(regexp_full_match(field, '-?[0-9]+(\.0)?'), try_cast(split_part(field, '.', 1) AS BIGINT), NULL)
               FOR field IN fields] AS wholes,
           [if(regexp_full_match(field, '-?([0-9]+|[0-9]*\.[0-9][0-9]?)'), try_cast(field AS DECIMAL(12, 2)), NULL)
               FOR field IN fields] AS amounts,
           [if(regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
               AND field >= '0001', try_cast(field AS TIMESTAMP), NULL) FOR field IN fields] AS moments
    FROM split
)
SELECT topic, msg_offset, msg_time,
       wholes[1] AS vendor_id, moments[2] AS tpep_pickup_datetime, moments[3] AS tpep_dropoff_datetime,
       try_cast(wholes[4] AS INTEGER) AS passenger_count, amounts[5] AS trip_distance,
       try_cast(wholes[6] AS INTEGER) AS payment_type, wholes[7] AS pulocationid, amounts[8] AS total_amount
FROM readings
