SELECT * FROM green_tripdata WHERE lpep_pickup_datetime::DATE = DATE '2019-01-15'
