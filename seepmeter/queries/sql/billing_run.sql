WITH opened AS (
    SELECT i.subscription_id,
           start_date,
           CASE WHEN outcome IN ('churned', 'payment_failed_churn') THEN 'Churned'
                WHEN outcome = 'expired' THEN 'Expired'
                ELSE 'Active' END AS status,
           least(DATE '2024-12-31' - start_date,
                 CASE WHEN status <> 'Active' THEN 30 * months_active END) AS days,
           coalesce((SELECT new_plan_id
                     FROM plan_changes AS c JOIN dim_plans AS taken ON taken.plan_id = new_plan_id
                     WHERE c.subscription_id = i.subscription_id
                       AND change_date IS NOT NULL
                       AND taken.billing_cycle = held.billing_cycle
                       AND taken.tier_rank < held.tier_rank
                     ORDER BY change_date DESC, change_id DESC
                     LIMIT 1), i.plan_id) AS plan_id
    FROM subscription_intake AS i JOIN dim_plans AS held USING (plan_id)
    WHERE start_date IS NOT NULL
),
invoices AS (
    SELECT subscription_id,
           start_date + unnest(generate_series(
               0, days, if(billing_cycle = 'Monthly', 30, 365)))::INTEGER AS charge_date,
           monthly_price::DECIMAL(28, 2) * if(billing_cycle = 'Annual', 12, 1) AS amount
    FROM opened JOIN dim_plans USING (plan_id)
),
results AS (
    SELECT * FROM charge_attempts
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id, charge_date ORDER BY attempt_id DESC) = 1
)
SELECT subscription_id,
       status,
       plan_id,
       count(amount) AS invoice_count,
       coalesce(sum(amount), 0)::DOUBLE AS gross_billed,
       count(*) FILTER (charge_date > start_date) AS renewal_count,
       coalesce(sum(amount - round(amount * coalesce(discount_pct, 0.0), 2)) FILTER (NOT failed),
                0)::DOUBLE AS net_collected
FROM opened
LEFT JOIN invoices USING (subscription_id)
LEFT JOIN results USING (subscription_id, charge_date)
GROUP BY 1, 2, 3
