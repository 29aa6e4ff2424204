SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, service_type, count(*) AS trips,
       trips / sum(trips) OVER (PARTITION BY pickup_month) AS share
FROM (
    SELECT service_type, pickup_datetime FROM ${fact_trips}
    UNION ALL SELECT 'Fhv', pickup_datetime FROM ${fact_fhv_trips}
)
WHERE pickup_datetime IS NOT NULL
GROUP BY pickup_month, service_type
