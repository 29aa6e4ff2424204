SELECT count(*) AS num_records FROM fhv_tripdata WHERE pulocationid IS NULL AND dolocationid IS NULL
