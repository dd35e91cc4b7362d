WITH terms AS (
    SELECT subscription_id,
           start_date,
           monthly_price,
           if(billing_cycle = 'Monthly', 30, 365) AS cycle_days,
           least(DATE '2024-12-31' - start_date,
                 CASE WHEN outcome IN ('churned', 'payment_failed_churn', 'expired')
                      THEN 30 * months_active END) AS days
    FROM subscription_intake JOIN dim_plans USING (plan_id)
    WHERE start_date IS NOT NULL
)
SELECT subscription_id,
       (elapsed // cycle_days)::INTEGER AS renewal_no,
       start_date + elapsed::INTEGER AS renewal_date,
       monthly_price::DOUBLE AS mrr
FROM (SELECT *, unnest(generate_series(cycle_days, days, cycle_days)) AS elapsed FROM terms)
