WITH failures AS (
    SELECT strftime(payment_date, '%Y-%m') AS month,
           count(*) AS total_attempts,
           count(*) FILTER (status = 'Failed') AS failed_count,
           coalesce(sum(net_amount) FILTER (status = 'Failed' AND recovered = 0), 0)::DOUBLE
               AS unrecovered_revenue
    FROM fact_payments
    GROUP BY 1
),
cancellations AS (
    SELECT strftime(end_date, '%Y-%m') AS month,
           count(*) AS churned_subs,
           coalesce(sum(mrr), 0)::DOUBLE AS churned_mrr_lost
    FROM fact_subscriptions
    WHERE status = 'Churned'
    GROUP BY 1
)
SELECT * FROM failures FULL JOIN cancellations USING (month) WHERE month IS NOT NULL
