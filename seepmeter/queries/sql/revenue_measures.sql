WITH facts AS (
    SELECT 'subscription' AS fact, * FROM fact_subscriptions
    UNION ALL BY NAME SELECT 'payment' AS fact, * FROM fact_payments
)
SELECT segment,
       region,
       sum(net_amount) FILTER (status = 'Success')::DOUBLE AS total_revenue,
       sum(mrr) FILTER (status = 'Active')::DOUBLE AS mrr,
       (12 * sum(mrr) FILTER (status = 'Active'))::DOUBLE AS arr,
       count(DISTINCT subscription_id) FILTER (fact = 'subscription' AND status = 'Active')
           AS active_subscribers,
       sum(discount_amount) FILTER (status = 'Success')::DOUBLE AS total_discounts
FROM facts LEFT JOIN dim_customers USING (customer_id)
GROUP BY 1, 2
