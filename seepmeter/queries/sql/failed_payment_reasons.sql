WITH failed AS (SELECT *, count(*) OVER () AS n FROM fact_payments WHERE status = 'Failed')
SELECT failure_reason,
       count(*) AS occurrences,
       sum(net_amount)::DOUBLE AS revenue_at_risk,
       ((20000 * count(*) + n) // (2 * n)) / 100 AS pct_of_failures
FROM failed
GROUP BY failure_reason, n
