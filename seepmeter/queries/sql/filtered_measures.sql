WITH facts AS (
    SELECT 'subscription' AS fact, * FROM fact_subscriptions
    UNION ALL BY NAME SELECT 'payment' AS fact, * FROM fact_payments
    UNION ALL BY NAME SELECT 'downgrade' AS fact, old_plan_id AS plan_id, * FROM fact_downgrades
    UNION ALL BY NAME SELECT 'renewal' AS fact, * FROM fact_renewals
)
SELECT segment,
       sum(net_amount) FILTER (status = 'Success')::DOUBLE AS total_revenue,
       sum(mrr) FILTER (status = 'Active')::DOUBLE AS mrr,
       count(DISTINCT subscription_id) FILTER (fact = 'subscription' AND status = 'Active')
           AS active_subscribers,
       count(downgrade_id) AS downgrade_count,
       count(*) FILTER (renewed = 1) / nullif(count(renewal_id), 0) AS renewal_rate,
       sum(CASE WHEN fact = 'downgrade' THEN mrr_lost
                WHEN status IN ('Churned', 'Expired') THEN mrr
                WHEN status = 'Success' THEN discount_amount
                WHEN status = 'Failed' AND recovered = 0 THEN net_amount END)::DOUBLE
           AS total_leakage
FROM facts JOIN dim_customers USING (customer_id) JOIN dim_plans USING (plan_id)
WHERE region IN ('Eastshore', 'Southvale') AND tier_rank >= 2
GROUP BY 1
