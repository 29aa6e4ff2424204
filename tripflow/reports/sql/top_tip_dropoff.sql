SELECT dolocationid, zone AS dropoff_zone, tip_amount AS max_tip
FROM green_tripdata LEFT JOIN zone_lookup ON locationid = dolocationid
WHERE pulocationid IN (SELECT locationid FROM zone_lookup WHERE zone = 'Ossery Fields')
  AND dolocationid IS NOT NULL AND tip_amount IS NOT NULL
ORDER BY tip_amount DESC, dolocationid
LIMIT 1
