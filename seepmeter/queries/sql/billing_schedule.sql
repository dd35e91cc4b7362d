WITH terms AS (
    SELECT DISTINCT subscription_id,
           start_date,
           coalesce(end_date, DATE '2024-12-31') - start_date AS days,
           if(s.billing_cycle = 'Monthly', 30, 365) AS cycle_days,
           monthly_price * if(s.billing_cycle = 'Annual', 12, 1) AS charge
    FROM fact_subscriptions AS s LEFT JOIN dim_plans USING (plan_id)
)
SELECT subscription_id,
       (elapsed // cycle_days)::INTEGER AS cycle_no,
       start_date + elapsed::INTEGER AS billing_date,
       charge::DOUBLE AS charge_amount
FROM (SELECT *, unnest(generate_series(0, days, cycle_days)) AS elapsed FROM terms)
