WITH delivered AS (
    SELECT if(service = 'green', 'Green', 'Yellow') AS service_type, file_month,
           count(*) AS raw_rows, count(*) - count(vendorid) AS no_vendor
    FROM ${taxi_trips}
    GROUP BY ALL
), staged AS (
    SELECT service_type, file_month,
           CASE WHEN pickup_locationid IS NULL OR dropoff_locationid IS NULL THEN 'null'
                WHEN origin.locationid IS NULL OR destination.locationid IS NULL THEN 'unlisted'
                WHEN origin.borough <> 'Unknown' AND destination.borough <> 'Unknown' THEN 'fact'
                ELSE 'unknown'
           END AS fate
    FROM ${staged_taxi_trips}
    LEFT JOIN zone_lookup AS origin ON origin.locationid = pickup_locationid
    LEFT JOIN zone_lookup AS destination ON destination.locationid = dropoff_locationid
)
SELECT service_type, file_month, raw_rows, no_vendor,
       raw_rows - no_vendor - count(fate) AS duplicates,
       count(*) FILTER (fate = 'null') AS null_location,
       count(*) FILTER (fate = 'unlisted') AS unlisted_location,
       count(*) FILTER (fate = 'unknown') AS unknown_zone,
       count(*) FILTER (fate = 'fact') AS fact_rows
FROM delivered LEFT JOIN staged USING (service_type, file_month)
GROUP BY service_type, file_month, raw_rows, no_vendor
