-- One row per field of each line with a sound layout, with what the field is readable as.
SELECT *,
       if(regexp_full_match(field, '-?[0-9]+(\.0)?'), try_cast(split_part(field, '.', 1) AS BIGINT), NULL) AS whole,
       if(regexp_full_match(field, '-?([0-9]+|[0-9]*\.[0-9][0-9]?)'), try_cast(field AS DECIMAL(12, 2)), NULL)
           AS amount,
       if(regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
          AND field >= '0001', try_cast(field AS TIMESTAMP), NULL) AS moment
FROM (
    SELECT line_id, file_id, service, file_month, repeats_header,
           generate_subscripts(fields, 1)::INTEGER AS position,
           unnest(names) AS name,
           nullif(unnest(fields), '') AS field
    FROM ${split_csv_lines}
    WHERE fields IS NOT NULL AND NOT is_blank
)
