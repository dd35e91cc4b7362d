WITH facts AS (
    SELECT 'subscription' AS fact, * FROM fact_subscriptions
    UNION ALL BY NAME SELECT 'payment' AS fact, * FROM fact_payments
    UNION ALL BY NAME SELECT 'downgrade' AS fact, old_plan_id AS plan_id, * FROM fact_downgrades
)
SELECT customer_id,
       segment,
       coalesce(sum(net_amount) FILTER (status = 'Success'), 0)::DOUBLE AS total_revenue,
       coalesce(sum(mrr) FILTER (status = 'Churned'), 0)::DOUBLE AS churn_loss,
       coalesce(sum(net_amount) FILTER (status = 'Failed' AND recovered = 0), 0)::DOUBLE
           AS failed_payment_loss,
       coalesce(sum(mrr) FILTER (status = 'Expired'), 0)::DOUBLE AS expired_loss,
       coalesce(sum(mrr_lost), 0)::DOUBLE AS downgrade_loss,
       coalesce(sum(discount_amount) FILTER (status = 'Success'), 0)::DOUBLE AS discount_loss,
       coalesce(sum(CASE WHEN fact = 'downgrade' THEN mrr_lost
                         WHEN status IN ('Churned', 'Expired') THEN mrr
                         WHEN status = 'Success' THEN discount_amount
                         WHEN status = 'Failed' AND recovered = 0 THEN net_amount END), 0)::DOUBLE
           AS total_leakage
FROM facts FULL JOIN dim_customers USING (customer_id)
GROUP BY 1, 2
