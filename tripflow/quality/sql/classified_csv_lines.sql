-- Every line of the four services with its status, and for bad lines the reason.
WITH first_uses AS (
    SELECT * FROM ${csv_fields} QUALIFY position = min(position) OVER (PARTITION BY line_id, name)
), unreadable AS (
    SELECT line_id, arg_min(name, position) AS column_name
    FROM first_uses
    WHERE field IS NOT NULL AND CASE
        WHEN name IN ('pulocationid', 'dolocationid') OR (service, name) = ('fhv', 'sr_flag') THEN whole IS NULL
        WHEN service IN ('fhv', 'fhvhv') THEN name IN ('pickup_datetime', 'dropoff_datetime') AND moment IS NULL
        WHEN name IN ('lpep_pickup_datetime', 'lpep_dropoff_datetime') THEN service = 'green' AND moment IS NULL
        WHEN name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime') THEN service = 'yellow' AND moment IS NULL
        WHEN name IN ('ehail_fee', 'trip_type') AND service = 'yellow' THEN false
        WHEN name = 'vendorid' THEN whole IS NULL
        WHEN name IN ('passenger_count', 'ratecodeid', 'payment_type', 'trip_type')
            THEN try_cast(whole AS INTEGER) IS NULL
        WHEN name IN ('trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee',
                      'improvement_surcharge', 'total_amount', 'congestion_surcharge') THEN amount IS NULL
    END
    GROUP BY line_id
)
SELECT *,
       CASE WHEN fields IS NULL THEN 'layout' WHEN column_name IS NOT NULL THEN 'value' END AS reason,
       CASE WHEN is_blank THEN 'blank' WHEN reason IS NULL THEN 'good' ELSE 'bad' END AS status
FROM ${split_csv_lines} LEFT JOIN unreadable USING (line_id)
WHERE service IN ('yellow', 'green', 'fhv', 'fhvhv')
