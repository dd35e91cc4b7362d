SELECT subscription_id,
       s.customer_id,
       count(*) AS open_count,
       coalesce(sum(net_amount), 0)::DOUBLE AS open_amount,
       (DATE '2024-12-31' - min(payment_date))::INTEGER AS days_overdue,
       last(failure_reason ORDER BY payment_date NULLS FIRST, payment_id) AS last_reason,
       row_number() OVER (ORDER BY coalesce(sum(net_amount), 0) DESC, subscription_id) AS priority
FROM (SELECT DISTINCT * FROM fact_payments WHERE status = 'Failed' AND recovered = 0)
JOIN (SELECT DISTINCT * FROM fact_subscriptions WHERE status = 'Active') AS s
    USING (subscription_id)
GROUP BY 1, 2
