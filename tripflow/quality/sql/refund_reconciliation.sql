-- The n-th refund of a trip and amount reverses its n-th charge.
WITH billed AS (
    SELECT service, pickup_datetime, total_amount,
           [service, vendorid::VARCHAR, pickup_datetime::VARCHAR, dropoff_datetime::VARCHAR,
            pulocationid::VARCHAR, dolocationid::VARCHAR]::VARCHAR AS trip,
           row_number() OVER (PARTITION BY trip, total_amount) AS turn
    FROM ${taxi_trips}
)
SELECT refund.service, date_trunc('month', refund.pickup_datetime)::DATE AS pickup_month,
       count(*) AS refunds,
       count(*) - count(charge.trip) AS unmatched_refunds,
       sum(-refund.total_amount) AS refunded_amount,
       sum(if(charge.trip IS NULL, -refund.total_amount, 0)) AS unmatched_amount
FROM billed AS refund
LEFT JOIN billed AS charge
       ON charge.trip = refund.trip AND charge.total_amount = -refund.total_amount AND charge.turn = refund.turn
WHERE refund.total_amount < 0
GROUP BY ALL
