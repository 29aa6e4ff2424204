SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, sr_flag,
       origin.borough AS puborough, origin.zone AS puzone, destination.borough AS doborough, destination.zone AS dozone
FROM fhvhv_tripdata
JOIN zone_lookup AS origin ON origin.locationid = pulocationid
JOIN zone_lookup AS destination ON destination.locationid = dolocationid
