WITH facts AS (
    SELECT 'subscription' AS fact, * FROM fact_subscriptions
    UNION ALL BY NAME SELECT 'payment' AS fact, * FROM fact_payments
    UNION ALL BY NAME SELECT 'downgrade' AS fact, old_plan_id AS plan_id, * FROM fact_downgrades
)
SELECT segment,
       plan_name,
       sum(mrr) FILTER (status = 'Churned')::DOUBLE AS churn_loss,
       sum(net_amount) FILTER (status = 'Failed' AND recovered = 0)::DOUBLE AS failed_payment_loss,
       sum(mrr) FILTER (status = 'Expired')::DOUBLE AS expired_loss,
       sum(mrr_lost)::DOUBLE AS downgrade_loss,
       sum(discount_amount) FILTER (status = 'Success')::DOUBLE AS discount_loss,
       sum(CASE WHEN fact = 'downgrade' THEN mrr_lost
                WHEN status IN ('Churned', 'Expired') THEN mrr
                WHEN status = 'Success' THEN discount_amount
                WHEN status = 'Failed' AND recovered = 0 THEN net_amount END)::DOUBLE
           AS total_leakage,
       sum(net_amount) FILTER (status = 'Success')::DOUBLE AS total_revenue,
       total_leakage / nullif(total_revenue, 0) AS leakage_share_of_revenue
FROM facts LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_plans USING (plan_id)
GROUP BY 1, 2
