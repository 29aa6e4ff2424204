SELECT ends.*
FROM (
    SELECT service_type, tripid,
           unnest(['pickup_locationid', 'dropoff_locationid']) AS column_name,
           unnest([pickup_locationid, dropoff_locationid]) AS locationid
    FROM ${staged_taxi_trips}
) AS ends
ANTI JOIN zone_lookup USING (locationid)
WHERE ends.locationid IS NOT NULL
