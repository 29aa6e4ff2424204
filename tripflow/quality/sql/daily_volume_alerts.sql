WITH counted AS (
    SELECT service, pickup_datetime::DATE AS pickup_date, count(*) AS trips FROM ${all_trips} GROUP BY ALL
), delivered AS (
    SELECT service, file_month FROM ${taxi_trips}
    UNION SELECT 'fhv', file_month FROM fhv_tripdata
    UNION SELECT 'fhvhv', DATE '2021-06-01' FROM fhvhv_tripdata
), calendar AS (
    SELECT service,
           unnest(generate_series(min(file_month), last_day(max(file_month)), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM delivered
    GROUP BY service
), days AS (
    SELECT service, pickup_date, coalesce(counted.trips, 0) AS trips,
           median(counted.trips) OVER (
               PARTITION BY service, dayofweek(pickup_date)
               ORDER BY pickup_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
           ) AS usual_trips
    FROM calendar LEFT JOIN counted USING (service, pickup_date)
)
SELECT *, CASE WHEN trips = 0 THEN 'missing' WHEN trips < usual_trips THEN 'low' ELSE 'high' END AS alert
FROM days
WHERE trips = 0
   OR trips NOT BETWEEN usual_trips / 2 AND usual_trips * 2
      AND (trips - usual_trips) ** 2 > 9 * (trips + usual_trips) / 2
