SELECT strftime(signup_date, '%Y-%m') AS cohort_month,
       count(*) AS cohort_size,
       count(*) FILTER (status = 'Active') AS still_active,
       ((2000 * still_active + cohort_size) // (2 * cohort_size)) / 10 AS retention_pct,
       coalesce(sum(mrr) FILTER (status = 'Active'), 0)::DOUBLE AS retained_mrr
FROM fact_subscriptions JOIN dim_customers USING (customer_id)
GROUP BY 1
