WITH subscriptions AS (SELECT DISTINCT * FROM fact_subscriptions),
movements(day, kind, amount) AS (
    SELECT start_date, 'New', current_monthly_value FROM subscriptions
    UNION ALL SELECT end_date, status, mrr FROM subscriptions WHERE status IN ('Churned', 'Expired')
    UNION ALL SELECT downgrade_date, 'Downgraded', mrr_lost
              FROM (SELECT DISTINCT * FROM fact_downgrades)
),
calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS m
    FROM movements
),
monthly AS (
    SELECT m,
           coalesce(sum(amount) FILTER (kind = 'New'), 0) AS won,
           coalesce(sum(amount) FILTER (kind = 'Downgraded'), 0) AS downgraded,
           coalesce(sum(amount) FILTER (kind = 'Churned'), 0) AS churned,
           coalesce(sum(amount) FILTER (kind = 'Expired'), 0) AS expired,
           won - downgraded - churned - expired AS net
    FROM calendar LEFT JOIN movements ON date_trunc('month', day) = m
    GROUP BY m
)
SELECT strftime(m, '%Y-%m') AS month,
       (sum(net) OVER (ORDER BY m) - net)::DOUBLE AS opening_mrr,
       won::DOUBLE AS new_mrr,
       downgraded::DOUBLE AS downgrade_mrr,
       churned::DOUBLE AS churned_mrr,
       expired::DOUBLE AS expired_mrr,
       sum(net) OVER (ORDER BY m)::DOUBLE AS closing_mrr
FROM monthly
