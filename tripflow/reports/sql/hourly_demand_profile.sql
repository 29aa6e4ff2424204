WITH slots AS (
    SELECT unnest(['yellow', 'green', 'fhv', 'fhvhv']) AS service,
           (slot // 24 + 1)::INTEGER AS weekday, (slot % 24)::INTEGER AS pickup_hour
    FROM range(168) AS week (slot)
), pickups AS (
    SELECT service, isodow(pickup_datetime) AS weekday, hour(pickup_datetime) AS pickup_hour, count(*) AS counted
    FROM ${all_trips}
    GROUP BY ALL
)
SELECT slots.*, coalesce(counted, 0) AS trips, trips / sum(counted) OVER (PARTITION BY service) AS share
FROM slots LEFT JOIN pickups USING (service, weekday, pickup_hour)
