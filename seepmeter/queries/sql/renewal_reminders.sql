WITH active AS (
    SELECT DISTINCT *, if(billing_cycle = 'Monthly', 30, 365) AS cycle_days
    FROM fact_subscriptions
    WHERE status = 'Active' AND start_date IS NOT NULL
),
boundaries AS (
    SELECT *, start_date + unnest(generate_series(
        cycle_days, abs(DATE '2024-12-31' - start_date) + cycle_days, cycle_days))::INTEGER AS day
    FROM active
),
upcoming AS (
    SELECT subscription_id, customer_id, auto_renew, mrr, min(day) AS renewal_date
    FROM boundaries
    WHERE day > DATE '2024-12-31'
    GROUP BY ALL
)
SELECT subscription_id,
       days_before,
       customer_id,
       renewal_date,
       renewal_date - days_before AS reminder_date,
       auto_renew IS DISTINCT FROM 1 AS needs_action,
       (12 * mrr)::DOUBLE AS arr_at_stake
FROM (SELECT *, unnest([30, 7, 1]) AS days_before FROM upcoming)
WHERE reminder_date >= DATE '2024-12-31'
