SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pulocationid, count(*) AS rides
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTES, tpep_pickup_datetime) - to_minutes(unnest([0, 10, 20, 30, 40, 50]))
               AS window_start,
           pulocationid
    FROM ${rides_of_both_topics}
    WHERE tpep_pickup_datetime IS NOT NULL
)
GROUP BY ALL
