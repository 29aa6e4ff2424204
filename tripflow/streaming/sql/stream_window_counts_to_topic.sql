WITH timely AS (
    SELECT * FROM ${rides_of_both_topics}
    WHERE msg_time BETWEEN tpep_pickup_datetime AND tpep_pickup_datetime + INTERVAL 2 HOURS
)
SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, pulocationid,
       pulocationid::VARCHAR AS msg_key, count(*) AS rides
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTES, tpep_pickup_datetime) - to_minutes(unnest([0, 5])) AS window_start,
           pulocationid
    FROM timely
)
WHERE window_end <= (SELECT max(tpep_pickup_datetime) - INTERVAL 2 HOURS FROM timely)
GROUP BY ALL
