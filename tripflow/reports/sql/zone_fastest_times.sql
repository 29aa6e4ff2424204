WITH RECURSIVE known AS (SELECT locationid FROM zone_lookup WHERE borough <> 'Unknown'),
direct AS (
    SELECT pulocationid AS origin, dolocationid AS destination, list_sort(list(seconds))[(count(*) + 1) // 2] AS seconds
    FROM (SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS seconds FROM fhvhv_tripdata)
    WHERE seconds > 0 AND pulocationid <> dolocationid AND pulocationid IN (FROM known) AND dolocationid IN (FROM known)
    GROUP BY pulocationid, dolocationid
), best (origin, destination, cost) USING KEY (origin, destination) AS (
    SELECT origin, destination, [seconds, 1] FROM direct
    UNION ALL
    SELECT changed.origin, direct.destination, min([changed.cost[1] + direct.seconds, changed.cost[2] + 1])
    FROM best AS changed
    JOIN direct ON direct.origin = changed.destination AND direct.destination <> changed.origin
    LEFT JOIN recurring.best AS so_far ON so_far.origin = changed.origin AND so_far.destination = direct.destination
    WHERE so_far.cost IS NULL OR [changed.cost[1] + direct.seconds, changed.cost[2] + 1] < so_far.cost
    GROUP BY changed.origin, direct.destination
)
SELECT origin AS from_locationid, destination AS to_locationid, cost[1] AS seconds, cost[2]::INTEGER AS legs,
       direct.seconds AS direct_seconds
FROM best LEFT JOIN direct USING (origin, destination)
