WITH pickups AS (
    SELECT line_id,
           moments[CASE service WHEN 'green' THEN 'lpep_' WHEN 'yellow' THEN 'tpep_' ELSE '' END || 'pickup_datetime']
               AS pickup
    FROM ${good_csv_lines}
), lines AS (
    SELECT file_id, line_text, status, pickup FROM ${classified_csv_lines} LEFT JOIN pickups USING (line_id)
)
SELECT file_id, service, file_month,
       count(status) AS line_count,
       count(*) FILTER (status = 'good') AS good_lines,
       count(*) FILTER (status = 'bad') AS bad_lines,
       count(*) FILTER (status = 'blank') AS blank_lines,
       good_lines - count(DISTINCT line_text) FILTER (status = 'good') AS repeated_lines,
       count(*) FILTER (date_trunc('month', pickup) <> file_month) AS rows_outside_month
FROM trip_files LEFT JOIN lines USING (file_id)
WHERE service IN ('yellow', 'green', 'fhv', 'fhvhv')
GROUP BY file_id, service, file_month
