SELECT DISTINCT unnest(['plain', 'by_day']) AS layout, affiliated_base_number
FROM fhv_tripdata
WHERE pickup_datetime BETWEEN TIMESTAMP '2019-03-01' AND TIMESTAMP '2019-03-31'
