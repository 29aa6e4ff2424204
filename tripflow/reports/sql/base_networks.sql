WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([base, own_base]) AS base, unnest([own_base, base]) AS neighbour FROM ${cleaned_fhv_trips}
), labels (base, network) USING KEY (base) AS (
    SELECT DISTINCT base, base FROM links WHERE base IS NOT NULL
    UNION ALL
    SELECT links.neighbour, min(changed.network)
    FROM labels AS changed
    JOIN links ON links.base = changed.base
    JOIN recurring.labels AS known ON known.base = links.neighbour AND changed.network < known.network
    GROUP BY links.neighbour
)
SELECT base, network, count(*) OVER (PARTITION BY network) AS network_size FROM labels
