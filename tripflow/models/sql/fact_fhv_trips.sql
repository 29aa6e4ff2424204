SELECT pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
       destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
       pickup_datetime, dropoff_datetime, sr_flag
FROM fhv_tripdata
JOIN zone_lookup AS origin ON origin.locationid = pulocationid
JOIN zone_lookup AS destination ON destination.locationid = dolocationid
WHERE origin.borough <> 'Unknown' AND destination.borough <> 'Unknown'
