SELECT * EXCLUDE (file_month)
FROM ${staged_taxi_trips}
QUALIFY row_number() OVER (PARTITION BY service_type ORDER BY tripid) <= 100
