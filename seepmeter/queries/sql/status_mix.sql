SELECT table_name, status, count(*) AS row_count
FROM (SELECT 'fact_subscriptions' AS table_name, status FROM fact_subscriptions
      UNION ALL SELECT 'fact_payments', status FROM fact_payments)
WHERE status IS NOT NULL
GROUP BY 1, 2
