WITH payments AS (
    SELECT *, plan_id IN (SELECT plan_id FROM dim_plans) AS known FROM fact_payments
),
subscriptions AS (
    SELECT *, customer_id IN (SELECT customer_id FROM dim_customers) AS known
    FROM fact_subscriptions
),
amounts(identity, amount, kept) AS (
    SELECT 'failed_count', 1, known FROM payments WHERE status = 'Failed'
    UNION ALL SELECT 'failed_revenue', net_amount, known FROM payments WHERE status = 'Failed'
    UNION ALL SELECT 'revenue', net_amount, known FROM payments WHERE status = 'Success'
    UNION ALL SELECT 'discounts', discount_amount, known FROM payments WHERE status = 'Success'
    UNION ALL SELECT 'churn_mrr', mrr, end_date IS NOT NULL
              FROM subscriptions WHERE status = 'Churned'
    UNION ALL SELECT 'expired_mrr', mrr, known FROM subscriptions WHERE status = 'Expired'
    UNION ALL SELECT 'active_mrr', mrr, known FROM subscriptions WHERE status = 'Active'
    UNION ALL SELECT 'subscriptions', 1, known FROM subscriptions
    UNION ALL SELECT 'downgrade_mrr', mrr_lost,
                     old_plan_id IN (SELECT plan_id FROM dim_plans)
                     AND new_plan_id IN (SELECT plan_id FROM dim_plans)
              FROM fact_downgrades
    UNION ALL SELECT unnest(['failed_count', 'failed_revenue', 'revenue', 'discounts', 'churn_mrr',
                             'expired_mrr', 'active_mrr', 'subscriptions', 'downgrade_mrr']),
                     0, true
)
SELECT identity,
       sum(amount)::DOUBLE AS headline,
       sum(amount) FILTER (kept)::DOUBLE AS breakdown,
       (sum(amount) - sum(amount) FILTER (kept))::DOUBLE AS difference
FROM amounts
GROUP BY 1
