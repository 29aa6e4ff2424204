WITH routes AS (
    SELECT pulocationid, dolocationid,
           count(*) FILTER (service = 'yellow') AS yellow_trips,
           count(*) FILTER (service = 'green') AS green_trips,
           count(*) FILTER (service = 'fhv') AS fhv_trips,
           count(*) FILTER (service = 'fhvhv') AS fhvhv_trips,
           count(*) AS trips
    FROM ${all_trips}
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT there.*, coalesce(back.trips, 0) AS return_trips
FROM routes AS there
LEFT JOIN routes AS back ON back.pulocationid = there.dolocationid AND back.dolocationid = there.pulocationid
