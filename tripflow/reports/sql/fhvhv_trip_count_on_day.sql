SELECT count(*) AS trips FROM fhvhv_tripdata WHERE pickup_datetime::DATE = DATE '2021-06-15'
