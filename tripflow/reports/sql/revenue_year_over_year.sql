WITH quarters AS (
    SELECT service_type, year(pickup_datetime)::INTEGER AS pickup_year,
           quarter(pickup_datetime)::INTEGER AS pickup_quarter, sum(total_amount) AS revenue
    FROM ${fact_trips}
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, earlier.revenue AS prior_revenue,
       (later.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0)::DOUBLE AS growth
FROM quarters AS later
LEFT JOIN quarters AS earlier
       ON earlier.service_type = later.service_type
      AND earlier.pickup_quarter = later.pickup_quarter
      AND earlier.pickup_year = later.pickup_year - 1
