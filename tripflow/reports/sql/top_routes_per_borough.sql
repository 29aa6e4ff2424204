SELECT service_type, pickup_borough,
       row_number() OVER (
           PARTITION BY service_type, pickup_borough ORDER BY revenue DESC, pickup_locationid, dropoff_locationid
       )::INTEGER AS place,
       pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone, trips, revenue
FROM (
    SELECT service_type, pickup_borough, pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone,
           count(*) AS trips, sum(total_amount) AS revenue
    FROM ${fact_trips}
    WHERE total_amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
