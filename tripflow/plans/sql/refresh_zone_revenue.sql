SELECT revenue.*,
       EXISTS (
           SELECT 1 FROM ${taxi_trips}
           WHERE file_month >= DATE '2020-01-01' AND vendorid IS NOT NULL AND service = lower(revenue.service_type)
             AND date_trunc('month', pickup_datetime) IS NOT DISTINCT FROM revenue.revenue_month
       ) AS refreshed
FROM ${monthly_zone_revenue} AS revenue
