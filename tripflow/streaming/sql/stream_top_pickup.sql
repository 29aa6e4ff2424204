SELECT * FROM ${stream_pickup_counts} ORDER BY rides DESC, pulocationid NULLS LAST LIMIT 1
