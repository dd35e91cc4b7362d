WITH facts AS (
    SELECT 'subscription' AS fact, * FROM fact_subscriptions
    UNION ALL BY NAME SELECT 'renewal' AS fact, * FROM fact_renewals
)
SELECT region,
       plan_name,
       count(DISTINCT subscription_id) FILTER (fact = 'subscription' AND status = 'Active')
           / nullif(count(DISTINCT subscription_id) FILTER (fact = 'subscription'), 0)
           AS retention_rate,
       count(*) FILTER (renewed = 1) / nullif(count(renewal_id), 0) AS renewal_rate,
       sum(mrr) FILTER (status = 'Active')::DOUBLE
           / count(mrr) FILTER (status = 'Active') AS arpu,
       avg(date_diff('month', start_date, coalesce(end_date, DATE '2024-12-31')))
           AS avg_lifetime_months,
       (0.80 * sum(mrr) FILTER (status = 'Active'))::DOUBLE
           / count(mrr) FILTER (status = 'Active') * avg_lifetime_months AS clv
FROM facts LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_plans USING (plan_id)
GROUP BY 1, 2
