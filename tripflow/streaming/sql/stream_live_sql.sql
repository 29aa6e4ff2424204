SELECT topic, payment_type, count(*) AS rides, sum(passenger_count)::BIGINT AS passengers,
       max(tpep_pickup_datetime) AS last_pickup
FROM ${rides_of_both_topics}
GROUP BY ALL
