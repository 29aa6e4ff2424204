SELECT checked, tripid, count(*) AS occurrences
FROM (
    SELECT service || '_tripdata' AS checked,
           md5(vendorid || '-' || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')) AS tripid
    FROM ${taxi_trips}
    WHERE vendorid IS NOT NULL
    UNION ALL
    SELECT 'fact_trips', tripid FROM ${fact_trips}
)
GROUP BY ALL
HAVING count(*) > 1
