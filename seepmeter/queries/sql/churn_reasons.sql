WITH churned AS (SELECT *, count(*) OVER () AS n FROM fact_subscriptions WHERE status = 'Churned')
SELECT cancel_reason,
       count(*) AS churned_customers,
       sum(mrr)::DOUBLE AS mrr_lost,
       (12 * sum(mrr))::DOUBLE AS arr_lost,
       ((20000 * count(*) + n) // (2 * n)) / 100 AS pct_of_churn
FROM churned
GROUP BY cancel_reason, n
