WITH headers AS (
    SELECT file_id, service,
           regexp_extract_all(lower(regexp_replace(header_line, '\r$', '')) || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
               AS names
    FROM trip_files
), columns AS (
    SELECT file_id, service, generate_subscripts(names, 1)::INTEGER AS position,
           unnest([if(name[1] = '"', replace(name[2:-2], '""', '"'), name) FOR name IN names]) AS column_name
    FROM headers
), seen AS (
    SELECT file_id, position, count(*) - count(field) AS null_count,
           CASE count(field)
               WHEN 0 THEN 'empty'
               WHEN count(whole) FILTER (NOT contains(field, '.')) THEN 'bigint'
               WHEN count(*) FILTER (whole IS NOT NULL OR amount IS NOT NULL) THEN 'double'
               WHEN count(moment) THEN 'timestamp'
               ELSE 'string'
           END AS inferred_type
    FROM ${csv_fields}
    WHERE NOT repeats_header
    GROUP BY file_id, position
)
SELECT file_id, position, column_name,
       coalesce(seen.null_count, 0) AS null_count,
       coalesce(seen.inferred_type, 'empty') AS inferred_type,
       count(DISTINCT nullif(seen.inferred_type, 'empty')) OVER (PARTITION BY service, column_name) > 1 AS drifts
FROM columns LEFT JOIN seen USING (file_id, position)
