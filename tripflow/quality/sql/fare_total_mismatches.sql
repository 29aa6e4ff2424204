SELECT service, file_month, vendorid, count(*) AS trips,
       count(*) FILTER (difference <> 0) AS mismatched_trips,
       sum(difference)::DECIMAL(38, 2) AS net_difference,
       max(abs(difference))::DECIMAL(38, 2) AS largest_difference
FROM (
    SELECT *, total_amount - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
                                       improvement_surcharge, congestion_surcharge]) AS difference
    FROM ${taxi_trips}
    WHERE total_amount IS NOT NULL
)
GROUP BY ALL
