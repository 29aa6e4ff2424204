SELECT origin.zone AS puzone, count(*) AS trips
FROM fhvhv_tripdata
JOIN zone_lookup AS origin ON origin.locationid = pulocationid
JOIN zone_lookup AS destination ON destination.locationid = dolocationid
GROUP BY ALL
ORDER BY trips DESC, puzone NULLS LAST
LIMIT 5
