-- The record kept for each taxi trip, in the staged shape, with its service and file month.
WITH green AS (
    SELECT 'Green' AS service_type,
           * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
    FROM green_tripdata
    WHERE vendorid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, lpep_pickup_datetime
        ORDER BY lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid,
                 passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
                 improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, file_month
    ) = 1
), yellow AS (
    SELECT 'Yellow' AS service_type, 1 AS trip_type, 0 AS ehail_fee,
           * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
    FROM yellow_tripdata
    WHERE vendorid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime
        ORDER BY tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag,
                 pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                 improvement_surcharge, total_amount, congestion_surcharge, file_month
    ) = 1
)
SELECT service_type,
       md5(vendorid || '-' || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')) AS tripid,
       vendorid, ratecodeid, pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count,
       trip_distance::DECIMAL(38, 9) AS trip_distance,
       trip_type,
       fare_amount::DECIMAL(38, 9) AS fare_amount,
       extra::DECIMAL(38, 9) AS extra,
       mta_tax::DECIMAL(38, 9) AS mta_tax,
       tip_amount::DECIMAL(38, 9) AS tip_amount,
       tolls_amount::DECIMAL(38, 9) AS tolls_amount,
       ehail_fee::DECIMAL(38, 9) AS ehail_fee,
       improvement_surcharge::DECIMAL(38, 9) AS improvement_surcharge,
       total_amount::DECIMAL(38, 9) AS total_amount,
       payment_type,
       CASE WHEN payment_type BETWEEN 1 AND 6
            THEN ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][payment_type]
       END AS payment_type_description,
       congestion_surcharge::DECIMAL(38, 9) AS congestion_surcharge,
       file_month
FROM (SELECT * FROM green UNION ALL BY NAME SELECT * FROM yellow)
