SELECT pulocationid, dolocationid, count(*) AS approx_trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM ${all_trips}
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY approx_trips >= 0.0015::DOUBLE * total_trips
