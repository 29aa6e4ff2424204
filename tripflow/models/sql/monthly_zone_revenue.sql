SELECT pickup_zone AS revenue_zone,
       date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
       service_type,
       sum(fare_amount) AS revenue_monthly_fare,
       sum(COLUMNS('^(extra|mta_tax|tip_amount|tolls_amount|ehail_fee|total_amount|.*_surcharge)$'))
           AS "revenue_monthly_\1",
       count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_montly_passenger_count,
       sum(trip_distance)::DOUBLE / count(trip_distance) AS avg_montly_trip_distance
FROM ${fact_trips}
GROUP BY ALL
