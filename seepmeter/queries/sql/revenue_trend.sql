SELECT strftime(payment_date, '%Y-%m') AS month, sum(net_amount)::DOUBLE AS revenue_collected
FROM fact_payments
WHERE status = 'Success'
GROUP BY 1
