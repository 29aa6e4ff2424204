WITH marked AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup,
           pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 5 MINUTES AS starts_spell
    FROM ${rides_of_both_topics}
    WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_spell) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM marked
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS rides
FROM numbered
GROUP BY pulocationid, spell
