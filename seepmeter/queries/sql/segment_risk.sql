WITH segments AS (
    SELECT segment,
           count(DISTINCT subscription_id) FILTER (status = 'Active')
               / count(DISTINCT subscription_id) AS retention_rate,
           (0.80 * sum(mrr) FILTER (status = 'Active'))::DOUBLE
               / count(mrr) FILTER (status = 'Active')
               * avg(date_diff('month', start_date, coalesce(end_date, DATE '2024-12-31'))) AS clv
    FROM fact_subscriptions LEFT JOIN dim_customers USING (customer_id)
    GROUP BY 1
)
SELECT *,
       rank() OVER (ORDER BY round(clv, 9) DESC NULLS LAST)::INTEGER AS clv_rank,
       rank() OVER (ORDER BY retention_rate)::INTEGER AS weakness_rank
FROM segments
