SELECT ['zone', 'borough', 'service', 'total'][1 + bit_count(grouping(service_type, pickup_borough, pickup_zone))]
           AS level,
       service_type, pickup_borough, pickup_zone, count(*) AS trips, sum(total_amount) AS revenue
FROM ${fact_trips}
GROUP BY ROLLUP (service_type, pickup_borough, pickup_zone)
