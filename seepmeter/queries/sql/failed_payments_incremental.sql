WITH winners AS (
    SELECT * FROM payment_feed
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY event_time DESC, event_id DESC) = 1
),
merged AS (
    SELECT * FROM winners WHERE op <> 'delete'
    UNION ALL BY NAME
    SELECT DISTINCT * FROM fact_payments ANTI JOIN winners USING (payment_id)
)
SELECT strftime(payment_date, '%Y-%m') AS month,
       count(*) AS total_attempts,
       count(*) FILTER (status = 'Failed') AS failed_count,
       ((20000 * failed_count + total_attempts) // (2 * total_attempts)) / 100 AS failure_rate_pct,
       coalesce(sum(net_amount) FILTER (status = 'Failed' AND recovered = 1), 0)::DOUBLE
           AS recovered_revenue,
       coalesce(sum(net_amount) FILTER (status = 'Failed' AND recovered = 0), 0)::DOUBLE
           AS unrecovered_revenue
FROM merged
GROUP BY 1
