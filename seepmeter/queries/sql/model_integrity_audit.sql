WITH customers AS (SELECT customer_id FROM dim_customers),
plans AS (SELECT plan_id FROM dim_plans),
subscriptions AS (SELECT subscription_id FROM fact_subscriptions),
counts AS (
    SELECT 'fact_subscriptions' AS table_name,
           count(*) - count(DISTINCT subscription_id) AS repeated_id,
           count(*) FILTER ((customer_id IN (FROM customers)) IS NOT TRUE) AS unknown_customer,
           count(*) FILTER ((plan_id IN (FROM plans)) IS NOT TRUE) AS unknown_plan,
           count(*) FILTER ((status IN ('Active', 'Churned', 'Expired')) IS NOT TRUE) AS bad_status,
           count(*) FILTER (start_date IS NULL OR end_date < start_date
                            OR status = 'Active' AND end_date IS NOT NULL
                            OR status IN ('Churned', 'Expired') AND end_date IS NULL) AS bad_dates
    FROM fact_subscriptions
    UNION ALL BY NAME
    SELECT 'fact_payments' AS table_name,
           count(*) - count(DISTINCT payment_id) AS repeated_id,
           count(*) FILTER ((customer_id IN (FROM customers)) IS NOT TRUE) AS unknown_customer,
           count(*) FILTER ((plan_id IN (FROM plans)) IS NOT TRUE) AS unknown_plan,
           count(*) FILTER (subscription_id NOT IN (FROM subscriptions)) AS unknown_subscription,
           count(*) FILTER ((status IN ('Success', 'Failed')) IS NOT TRUE) AS bad_status,
           count(*) FILTER ((gross_amount - discount_amount = net_amount) IS NOT TRUE)
               AS bad_amounts
    FROM fact_payments
    UNION ALL BY NAME
    SELECT 'fact_downgrades' AS table_name,
           count(*) - count(DISTINCT downgrade_id) AS repeated_id,
           count(*) FILTER ((customer_id IN (FROM customers)) IS NOT TRUE) AS unknown_customer,
           count(*) FILTER ((old_plan_id IN (FROM plans)
                             AND new_plan_id IN (FROM plans)) IS NOT TRUE) AS unknown_plan,
           count(*) FILTER (subscription_id NOT IN (FROM subscriptions)) AS unknown_subscription,
           count(*) FILTER ((old_mrr - new_mrr = mrr_lost) IS NOT TRUE) AS bad_amounts
    FROM fact_downgrades
    UNION ALL BY NAME
    SELECT 'fact_renewals' AS table_name,
           count(*) - count(DISTINCT renewal_id) AS repeated_id,
           count(*) FILTER ((customer_id IN (FROM customers)) IS NOT TRUE) AS unknown_customer,
           count(*) FILTER ((plan_id IN (FROM plans)) IS NOT TRUE) AS unknown_plan,
           count(*) FILTER (subscription_id NOT IN (FROM subscriptions)) AS unknown_subscription
    FROM fact_renewals
)
SELECT * FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (table_name))))
