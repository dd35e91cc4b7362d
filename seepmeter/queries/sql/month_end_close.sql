WITH payment_events AS (
    FROM payment_feed
    WHERE received_at < TIMESTAMP '2025-02-01'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY event_time DESC, event_id DESC) = 1
),
subscription_events AS (
    FROM subscription_feed
    WHERE received_at < TIMESTAMP '2025-02-01'
    QUALIFY row_number()
        OVER (PARTITION BY subscription_id ORDER BY event_time DESC, event_id DESC) = 1
),
payments AS (
    SELECT DISTINCT 'opening' AS side, * FROM fact_payments
    UNION ALL BY NAME
    SELECT DISTINCT 'closing' AS side, * FROM fact_payments
    ANTI JOIN payment_events USING (payment_id)
    UNION ALL BY NAME
    SELECT 'closing' AS side, * FROM payment_events WHERE op <> 'delete'
),
subscriptions AS (
    SELECT DISTINCT 'opening' AS side, * FROM fact_subscriptions
    UNION ALL BY NAME
    SELECT DISTINCT 'closing' AS side, * FROM fact_subscriptions
    ANTI JOIN subscription_events USING (subscription_id)
    UNION ALL BY NAME
    SELECT 'closing' AS side, * FROM subscription_events WHERE op <> 'delete'
),
amounts AS (
    SELECT side,
           count(*) OVER (PARTITION BY payment_id) AS sides,
           unnest(['total_revenue', 'discount_loss', 'failed_payment_loss']) AS figure,
           unnest([if(status = 'Success', net_amount, 0),
                   if(status = 'Success', discount_amount, 0),
                   if(status = 'Failed' AND recovered = 0, net_amount, 0)]) AS amount
    FROM payments
    UNION ALL
    SELECT side,
           count(*) OVER (PARTITION BY subscription_id),
           unnest(['mrr', 'churn_loss', 'expired_loss']),
           unnest([if(status = s, mrr, 0) FOR s IN ['Active', 'Churned', 'Expired']])
    FROM subscriptions
)
SELECT figure,
       coalesce(sum(amount) FILTER (side = 'opening'), 0)::DOUBLE AS opening,
       coalesce(sum(amount) FILTER (side = 'closing' AND sides = 1), 0)::DOUBLE AS added,
       coalesce(sum(amount) FILTER (side = 'opening' AND sides = 1), 0)::DOUBLE AS removed,
       coalesce(sum(if(side = 'closing', amount, -amount)) FILTER (sides = 2), 0)::DOUBLE
           AS changed,
       coalesce(sum(amount) FILTER (side = 'closing'), 0)::DOUBLE AS closing
FROM unnest(['total_revenue', 'discount_loss', 'failed_payment_loss',
             'mrr', 'churn_loss', 'expired_loss']) AS figures(figure)
LEFT JOIN amounts USING (figure)
GROUP BY figure
