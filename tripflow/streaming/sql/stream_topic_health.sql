SELECT topic, date_trunc('hour', msg_time) AS arrival_hour, count(*) AS messages,
       count(*) FILTER (tpep_pickup_datetime IS NULL) AS no_pickup_time,
       count(*) FILTER (tpep_pickup_datetime > msg_time) AS future_dated,
       count(*) FILTER (msg_time > tpep_pickup_datetime + INTERVAL 2 HOURS) AS late,
       messages - no_pickup_time - future_dated - late AS on_time
FROM ${delimited_rides}
GROUP BY topic, arrival_hour
