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
)
SELECT active AS active_subs,
       lost AS lost_subs,
       n AS total_subs,
       ((20000 * active + n) // nullif(2 * n, 0)) / 100 AS retention_rate_pct,
       ((20000 * taken + chances) // nullif(2 * chances, 0)) / 100 AS renewal_rate_pct,
       round(cents / priced) / 100 AS arpu_monthly,
       round(days / (3 * dated)) / 10 AS avg_lifetime_months,
       -- 0.80 / 30 is 2 / 75.
       sign(cents * days)
           * ((4 * abs(cents * days) + 75 * priced * dated) // (150 * priced * dated)) / 100 AS clv
FROM totals
