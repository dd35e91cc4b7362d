WITH churned AS (
    SELECT DISTINCT subscription_id,
           cancel_reason,
           mrr,
           end_date - (SELECT max(payment_date) FROM fact_payments AS p
                       WHERE p.subscription_id = s.subscription_id
                         AND p.status = 'Failed' AND recovered = 0
                         AND payment_date BETWEEN end_date - 90 AND end_date) AS days
    FROM fact_subscriptions AS s
    WHERE status = 'Churned' AND end_date IS NOT NULL
)
SELECT cancel_reason,
       count(*) AS churned_subs,
       count(days) AS preceded_subs,
       coalesce(sum(mrr) FILTER (days IS NOT NULL), 0)::DOUBLE AS preceded_mrr,
       avg(days) AS avg_days_to_churn
FROM churned
GROUP BY 1
