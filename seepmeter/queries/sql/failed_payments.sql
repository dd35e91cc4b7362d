SELECT strftime(payment_date, '%Y-%m') AS month,
       count(*) AS total_attempts,
       count(*) FILTER (status = 'Failed') AS failed_count,
       count(*) FILTER (status = 'Success') AS success_count,
       ((20000 * failed_count + total_attempts) // (2 * total_attempts)) / 100 AS failure_rate_pct,
       coalesce(sum(net_amount) FILTER (status = 'Failed'), 0)::DOUBLE AS failed_revenue,
       coalesce(sum(net_amount) FILTER (status = 'Failed' AND recovered = 1), 0)::DOUBLE
           AS recovered_revenue,
       coalesce(sum(net_amount) FILTER (status = 'Failed' AND recovered = 0), 0)::DOUBLE
           AS unrecovered_revenue
FROM fact_payments
GROUP BY 1
