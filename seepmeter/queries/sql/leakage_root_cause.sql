WITH categories(step, leakage_category) AS (
    VALUES (1, 'Churn Loss'), (2, 'Failed Payment Loss'), (3, 'Expired Subscription Loss'),
           (4, 'Downgrade Loss'), (5, 'Discount Loss')
),
amounts(step, amount) AS (
    SELECT CASE status WHEN 'Churned' THEN 1 WHEN 'Expired' THEN 3 END, mrr FROM fact_subscriptions
    UNION ALL SELECT 2, net_amount FROM fact_payments WHERE status = 'Failed' AND recovered = 0
    UNION ALL SELECT 4, mrr_lost FROM fact_downgrades
    UNION ALL SELECT 5, discount_amount FROM fact_payments WHERE status = 'Success'
),
losses AS (
    SELECT step, leakage_category, sum(amount) AS amount
    FROM categories LEFT JOIN amounts USING (step)
    GROUP BY 1, 2
)
SELECT leakage_category, amount::DOUBLE AS monthly_loss FROM losses ORDER BY step
