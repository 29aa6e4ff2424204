WITH rides AS (
    SELECT 'delimited' AS form, topic, msg_offset, msg_key, msg_value, pulocationid
    FROM ride_messages JOIN ${delimited_rides} AS decoded USING (topic, msg_offset)
    UNION ALL
    SELECT 'json', topic, msg_offset, msg_key, msg_value, pu_location_id
    FROM ride_json_messages JOIN ${stream_decode_json_rides} AS decoded USING (topic, msg_offset)
), stepped AS (
    SELECT *, nullif(msg_value, ''::BLOB) AS value,
           msg_offset - lag(msg_offset) OVER (PARTITION BY form, topic ORDER BY msg_offset) AS step
    FROM rides
), usual AS (
    SELECT form, topic, step AS usual_step FROM stepped WHERE step > 0 GROUP BY form, topic, step
    QUALIFY row_number() OVER (PARTITION BY form, topic ORDER BY count(*) DESC, step) = 1
)
SELECT form, topic, count(*) AS messages,
       count(*) - count(value) AS empty_values,
       count(value) - count(DISTINCT value) AS repeated_values,
       count(pulocationid) FILTER (msg_key IS NULL) AS missing_keys,
       count(pulocationid) FILTER (
           msg_key IS NOT NULL
           AND try_cast(regexp_extract(decode(msg_key), '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT)
               IS DISTINCT FROM pulocationid
       ) AS wrong_keys,
       usual_step,
       sum(greatest(step // usual_step - 1, 0))::BIGINT AS missing_offsets
FROM stepped LEFT JOIN usual USING (form, topic)
GROUP BY form, topic, usual_step
