-- One row per good line, with maps from its header's names to its fields, read in each possible way.
SELECT line_id, service, file_month,
       map(list(name), list(field)) AS texts,
       map(list(name), list(whole)) AS wholes,
       map(list(name), list(amount)) AS amounts,
       map(list(name), list(moment)) AS moments
FROM (SELECT * FROM ${csv_fields} QUALIFY position = min(position) OVER (PARTITION BY line_id, name))
WHERE line_id IN (SELECT line_id FROM ${classified_csv_lines} WHERE status = 'good')
GROUP BY line_id, service, file_month
