SELECT subscription_id,
       plan_id,
       billing_cycle,
       monthly_price::DOUBLE AS mrr,
       (monthly_price * if(billing_cycle = 'Annual', 12, 1))::DOUBLE AS charge_amount,
       CASE WHEN billing_cycle = 'Monthly' THEN 30 WHEN billing_cycle IS NOT NULL THEN 365 END
           AS cycle_days
FROM subscription_intake LEFT JOIN dim_plans USING (plan_id)
