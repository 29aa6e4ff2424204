SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY rides DESC, pulocationid)::INTEGER AS place,
       pulocationid, zone, rides
FROM (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, pulocationid, count(*) AS rides
    FROM ${rides_of_both_topics}
    WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN zone_lookup ON locationid = pulocationid
QUALIFY place <= 3
