SELECT count(*) AS records FROM fhv_tripdata
