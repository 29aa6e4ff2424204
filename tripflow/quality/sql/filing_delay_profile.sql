SELECT service, date_diff('month', date_trunc('month', pickup_datetime), file_month)::INTEGER AS months_late,
       count(*) AS trips,
       sum(trips) OVER (PARTITION BY service ORDER BY months_late) / sum(trips) OVER (PARTITION BY service)
           AS delivered_share
FROM (
    SELECT service, pickup_datetime, file_month FROM ${taxi_trips}
    UNION ALL SELECT 'fhv', pickup_datetime, file_month FROM fhv_tripdata
)
WHERE pickup_datetime IS NOT NULL
GROUP BY service, months_late
