SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trips,
       quantile_cont(fare_amount::DOUBLE, 0.5) AS fare_p50,
       quantile_cont(fare_amount::DOUBLE, 0.9) AS fare_p90,
       quantile_cont(fare_amount::DOUBLE, 0.99) AS fare_p99
FROM ${fact_trips}
WHERE pickup_datetime IS NOT NULL AND fare_amount > 0
GROUP BY ALL
