-- Every archived line with its file and its header's names. fields is null if the layout is broken.
WITH texts AS (
    SELECT *,
           regexp_replace(line_text, '\r$', '') AS line,
           regexp_replace(header_line, '\r$', '') AS header_text
    FROM trip_file_lines JOIN trip_files USING (file_id)
), tokens AS (
    SELECT *,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted_fields,
           regexp_extract_all(lower(header_text) || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted_names
    FROM texts
)
SELECT line_id, line_text, file_id, file_name, service, file_month,
       regexp_full_match(line, ' *') AS is_blank,
       line = header_text AS repeats_header,
       [if(name[1] = '"', replace(name[2:-2], '""', '"'), name) FOR name IN quoted_names] AS names,
       if(well_quoted AND len(quoted_fields) = len(quoted_names),
          [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN quoted_fields], NULL) AS fields
FROM tokens
