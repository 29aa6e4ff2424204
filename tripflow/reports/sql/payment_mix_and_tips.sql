SELECT service_type, pickup_borough, payment_type_description, count(*) AS trips,
       trips / sum(trips) OVER (PARTITION BY service_type, pickup_borough) AS share,
       (sum(tip_amount) FILTER (fare_amount > 0))::DOUBLE
           / (sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL))::DOUBLE AS tip_rate
FROM ${fact_trips}
GROUP BY service_type, pickup_borough, payment_type_description
