SELECT *, pickup_datetime::DATE AS pickup_date FROM fhv_tripdata
