SELECT base, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trips,
       count(DISTINCT pickup_datetime::DATE) AS active_days,
       count(sr_flag) AS shared_trips,
       count(*) FILTER (own_base <> base) AS other_base_trips
FROM ${cleaned_fhv_trips}
WHERE base IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY ALL
