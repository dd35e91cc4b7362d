WITH facts AS (
    SELECT 'subscription' AS fact, * FROM fact_subscriptions
    UNION ALL BY NAME SELECT 'payment' AS fact, * FROM fact_payments
    UNION ALL BY NAME SELECT 'downgrade' AS fact, old_plan_id AS plan_id, * FROM fact_downgrades
    UNION ALL BY NAME SELECT 'renewal' AS fact, * FROM fact_renewals
)
SELECT CASE grouping(region, segment) WHEN 1 THEN 'region' WHEN 2 THEN 'segment' ELSE 'all' END
           AS slice_by,
       coalesce(region, segment) AS slice_value,
       sum(net_amount) FILTER (status = 'Success')::DOUBLE AS total_revenue,
       sum(mrr) FILTER (status = 'Active')::DOUBLE AS mrr,
       (12 * sum(mrr) FILTER (status = 'Active'))::DOUBLE AS arr,
       count(DISTINCT subscription_id) FILTER (fact = 'subscription' AND status = 'Active')
           AS active_subscribers,
       count(*) FILTER (fact = 'subscription' AND status IN ('Churned', 'Expired'))
           / nullif(count(*) FILTER (fact = 'subscription'), 0) AS churn_rate,
       count(DISTINCT subscription_id) FILTER (fact = 'subscription' AND status = 'Active')
           / nullif(count(DISTINCT subscription_id) FILTER (fact = 'subscription'), 0)
           AS retention_rate,
       count(*) FILTER (renewed = 1) / nullif(count(renewal_id), 0) AS renewal_rate,
       sum(CASE WHEN fact = 'downgrade' THEN mrr_lost
                WHEN status IN ('Churned', 'Expired') THEN mrr
                WHEN status = 'Success' THEN discount_amount
                WHEN status = 'Failed' AND recovered = 0 THEN net_amount END)::DOUBLE
           AS total_leakage,
       (0.80 * sum(mrr) FILTER (status = 'Active'))::DOUBLE
           / count(mrr) FILTER (status = 'Active')
           * avg(date_diff('month', start_date, coalesce(end_date, DATE '2024-12-31'))) AS clv
FROM facts LEFT JOIN dim_customers USING (customer_id)
GROUP BY GROUPING SETS ((), (region), (segment))
