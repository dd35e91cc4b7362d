WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY subscription_id ORDER BY payment_date, payment_id) AS n,
           count(*) OVER (PARTITION BY subscription_id) AS payments
    FROM (SELECT DISTINCT * FROM fact_payments)
    WHERE status IN ('Success', 'Failed') AND payment_date IS NOT NULL
),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY subscription_id ORDER BY n) AS island
    FROM numbered
    WHERE status = 'Failed' AND recovered = 0
)
SELECT subscription_id,
       arg_min(payment_id, n) AS first_payment_id,
       min(payment_date) AS first_date,
       max(payment_date) AS last_date,
       count(*) AS misses,
       coalesce(sum(net_amount), 0)::DOUBLE AS amount_at_risk,
       bool_or(n = payments) AS is_open
FROM islands
GROUP BY subscription_id, island
HAVING count(*) >= 2
