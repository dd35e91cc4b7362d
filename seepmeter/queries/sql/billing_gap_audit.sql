WITH terms AS (
    SELECT DISTINCT subscription_id,
           start_date,
           least(end_date, DATE '2024-12-31') - start_date AS days,
           if(billing_cycle = 'Monthly', 30, 365) AS cycle_days
    FROM fact_subscriptions
    WHERE start_date IS NOT NULL
),
due AS (
    SELECT subscription_id,
           start_date + unnest(generate_series(0, days, cycle_days))::INTEGER AS cycle_start,
           true AS is_due
    FROM terms
),
billed AS (
    SELECT subscription_id,
           start_date + (cycle_days * floor((payment_date - start_date) / cycle_days))::INTEGER
               AS cycle_start,
           count(*) FILTER (status = 'Success') AS successes,
           sum(net_amount) FILTER (status = 'Success') AS net
    FROM (SELECT DISTINCT * FROM fact_payments) JOIN terms USING (subscription_id)
    WHERE payment_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT subscription_id,
       cycle_start,
       CASE WHEN successes IS NULL THEN 'unbilled'
            WHEN is_due AND successes >= 2 THEN 'double_billed'
            WHEN is_due IS NULL AND successes >= 1 THEN 'not_due' END AS finding,
       coalesce(successes, 0) AS success_count,
       coalesce(net, 0)::DOUBLE AS net_collected
FROM due FULL JOIN billed USING (subscription_id, cycle_start)
WHERE finding IS NOT NULL
