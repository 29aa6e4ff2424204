SELECT tpep_pickup_datetime::DATE AS pickup_date, locationid, borough, zone, count(*) AS rides,
       sum(total_amount) AS total_amount
FROM ${stream_decode_json_rides} JOIN zone_lookup ON locationid = pu_location_id
WHERE tpep_pickup_datetime IS NOT NULL AND borough <> 'Unknown'
GROUP BY ALL
