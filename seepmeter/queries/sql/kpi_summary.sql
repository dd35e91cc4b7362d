WITH totals AS (
    SELECT count(*) AS n,
           count(*) FILTER (status = 'Active') AS active,
           count(*) FILTER (status IN ('Churned', 'Expired')) AS lost,
           (100 * sum(mrr) FILTER (status = 'Active'))::HUGEINT AS cents,
           count(mrr) FILTER (status = 'Active') AS priced,
           sum(coalesce(end_date, DATE '2024-12-31') - start_date) AS days,
           count(start_date) AS dated,
           (SELECT count(*) FROM fact_renewals) AS chances,
           (SELECT count(*) FILTER (renewed = 1) FROM fact_renewals) AS taken
    FROM fact_subscriptions
),
leaks AS (
    SELECT customer_id, mrr AS amount FROM fact_subscriptions WHERE status IN ('Churned', 'Expired')
    UNION ALL
    SELECT customer_id, mrr_lost FROM fact_downgrades
    UNION ALL
    SELECT customer_id,
           CASE WHEN status = 'Success' THEN discount_amount
                WHEN status = 'Failed' AND recovered = 0 THEN net_amount END
    FROM fact_payments
)
SELECT (SELECT sum(net_amount) FILTER (status = 'Success') FROM fact_payments)::DOUBLE
           AS total_revenue,
       cents / 100 AS mrr,
       12 * cents / 100 AS arr,
       active AS active_subscribers,
       ((20000 * active + n) // nullif(2 * n, 0)) / 100 AS retention_rate_pct,
       ((20000 * taken + chances) // nullif(2 * chances, 0)) / 100 AS renewal_rate_pct,
       -- 0.80 / 30 is 2 / 75.
       sign(cents * days)
           * ((4 * abs(cents * days) + 75 * priced * dated) // (150 * priced * dated)) / 100 AS clv,
       (SELECT sum(amount) FROM leaks)::DOUBLE AS total_revenue_leakage,
       ((20000 * lost + n) // nullif(2 * n, 0)) / 100 AS churn_rate_pct
FROM totals
