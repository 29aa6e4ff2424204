SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, fare_amount,
       median((fare_amount * 100)::BIGINT) OVER route / 100 AS median_fare,
       count(*) OVER route AS route_trips
FROM yellow_tripdata
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND fare_amount > 0
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY (fare_amount * 100)::BIGINT > 2 * median((fare_amount * 100)::BIGINT) OVER route
