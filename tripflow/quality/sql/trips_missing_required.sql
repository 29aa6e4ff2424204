SELECT service, file_month, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       concat_ws(',', if(vendorid IS NULL, 'vendorid', NULL),
                      if(pickup_datetime IS NULL, 'pickup_datetime', NULL),
                      if(dropoff_datetime IS NULL, 'dropoff_datetime', NULL),
                      if(pulocationid IS NULL, 'pulocationid', NULL),
                      if(dolocationid IS NULL, 'dolocationid', NULL)) AS missing_columns
FROM ${taxi_trips}
WHERE missing_columns <> ''
