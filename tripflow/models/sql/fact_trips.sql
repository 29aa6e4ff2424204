SELECT tripid, vendorid, service_type, ratecodeid,
       pickup_locationid, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       dropoff_locationid, destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
       trips.* EXCLUDE (tripid, vendorid, service_type, ratecodeid, pickup_locationid, dropoff_locationid, file_month)
FROM ${staged_taxi_trips} AS trips
JOIN zone_lookup AS origin ON origin.locationid = pickup_locationid
JOIN zone_lookup AS destination ON destination.locationid = dropoff_locationid
WHERE origin.borough <> 'Unknown' AND destination.borough <> 'Unknown'
