WITH days AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips
    FROM yellow_tripdata
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT today.*,
       sum(earlier.trips) FILTER (earlier.pickup_date > today.pickup_date - 7) / 7 AS mean_7_days,
       coalesce(max(earlier.trips) FILTER (earlier.pickup_date = today.pickup_date - 7), 0) AS trips_week_before
FROM days AS today
JOIN days AS earlier
  ON earlier.pulocationid = today.pulocationid
 AND earlier.pickup_date BETWEEN today.pickup_date - 7 AND today.pickup_date
GROUP BY ALL
