WITH departures AS (
    SELECT pulocationid AS locationid, hour(pickup_datetime) AS hour, count(*) AS cars FROM ${all_trips} GROUP BY ALL
), arrivals AS (
    SELECT dolocationid AS locationid, hour(dropoff_datetime) AS hour, count(*) AS cars FROM ${all_trips} GROUP BY ALL
)
SELECT locationid, zone, hour::INTEGER AS hour,
       coalesce(departures.cars, 0) AS pickups, coalesce(arrivals.cars, 0) AS dropoffs, dropoffs - pickups AS surplus
FROM departures FULL JOIN arrivals USING (locationid, hour) JOIN zone_lookup USING (locationid)
WHERE hour IS NOT NULL AND borough <> 'Unknown'
