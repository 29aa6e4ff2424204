SELECT dispatching_base_num, pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
       pickup_datetime, dropoff_datetime, sr_flag
FROM fhv_tripdata
