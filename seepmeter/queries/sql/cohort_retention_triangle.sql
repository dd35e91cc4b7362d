WITH customer_months AS (
    SELECT customer_id,
           signup_date,
           last_day(unnest(generate_series(date_trunc('month', signup_date), DATE '2024-12-01',
                                           INTERVAL 1 MONTH))) AS day
    FROM dim_customers
)
SELECT strftime(signup_date, '%Y-%m') AS cohort_month,
       date_diff('month', signup_date, day)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS cohort_size,
       count(DISTINCT customer_id) FILTER (
           start_date <= day AND (status IN ('Churned', 'Expired') AND end_date <= day) IS NOT TRUE
       ) AS retained_customers,
       retained_customers / cohort_size AS retention_rate
FROM customer_months LEFT JOIN fact_subscriptions USING (customer_id)
GROUP BY 1, 2
