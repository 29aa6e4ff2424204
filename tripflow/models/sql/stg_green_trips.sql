SELECT * EXCLUDE (service_type, file_month) FROM ${staged_taxi_trips} WHERE service_type = 'Green'
