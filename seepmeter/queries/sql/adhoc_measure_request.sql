WITH facts AS (
    SELECT 'subscription' AS fact, mrr AS price, * FROM fact_subscriptions
    UNION ALL BY NAME SELECT 'payment' AS fact, * FROM fact_payments
    UNION ALL BY NAME SELECT 'downgrade' AS fact, old_plan_id AS plan_id, * FROM fact_downgrades
    UNION ALL BY NAME SELECT 'renewal' AS fact, * FROM fact_renewals
)
SELECT segment,
       dim_plans.billing_cycle,
       sum(net_amount) FILTER (status = 'Success')::DOUBLE AS total_revenue,
       sum(price) FILTER (status = 'Active')::DOUBLE AS mrr,
       (12 * sum(price) FILTER (status = 'Active'))::DOUBLE AS arr,
       count(DISTINCT subscription_id) FILTER (fact = 'subscription' AND status = 'Active')
           AS active_subscribers,
       sum(discount_amount) FILTER (status = 'Success')::DOUBLE AS total_discounts,
       count(payment_id) FILTER (status = 'Failed') AS failed_payments,
       failed_payments / nullif(count(payment_id), 0) AS payment_failure_rate,
       sum(net_amount) FILTER (status = 'Failed')::DOUBLE AS failed_revenue,
       sum(net_amount) FILTER (status = 'Failed' AND recovered = 1)::DOUBLE AS recovered_revenue,
       sum(net_amount) FILTER (status = 'Failed' AND recovered = 0)::DOUBLE AS unrecovered_revenue,
       recovered_revenue / nullif(failed_revenue, 0) AS recovery_rate,
       count(*) FILTER (fact = 'subscription' AND status = 'Churned') AS churned_subscribers,
       sum(price) FILTER (status = 'Churned')::DOUBLE AS churned_mrr,
       count(*) FILTER (fact = 'subscription' AND status IN ('Churned', 'Expired'))
           / nullif(count(*) FILTER (fact = 'subscription'), 0) AS churn_rate,
       count(*) FILTER (fact = 'subscription' AND status = 'Expired') AS expired_subscriptions,
       sum(price) FILTER (status = 'Expired')::DOUBLE AS missed_renewal_mrr,
       (12 * sum(price) FILTER (status = 'Expired'))::DOUBLE AS missed_renewal_arr,
       count(downgrade_id) AS downgrade_count,
       sum(mrr_lost)::DOUBLE AS downgrade_mrr,
       (12 * sum(mrr_lost))::DOUBLE AS downgrade_annual_loss,
       sum(gross_amount) FILTER (status = 'Success')::DOUBLE AS gross_revenue,
       total_discounts / nullif(gross_revenue, 0) AS effective_discount,
       active_subscribers
           / nullif(count(DISTINCT subscription_id) FILTER (fact = 'subscription'), 0)
           AS retention_rate,
       count(*) FILTER (renewed = 1) / nullif(count(renewal_id), 0) AS renewal_rate,
       sum(price) FILTER (status = 'Active')::DOUBLE
           / count(price) FILTER (status = 'Active') AS arpu,
       avg(date_diff('month', start_date, coalesce(end_date, DATE '2024-12-31')))
           AS avg_lifetime_months,
       (0.80 * sum(price) FILTER (status = 'Active'))::DOUBLE
           / count(price) FILTER (status = 'Active') * avg_lifetime_months AS clv,
       churned_mrr AS churn_loss,
       unrecovered_revenue AS failed_payment_loss,
       missed_renewal_mrr AS expired_loss,
       downgrade_mrr AS downgrade_loss,
       total_discounts AS discount_loss,
       sum(CASE WHEN fact = 'downgrade' THEN mrr_lost
                WHEN status IN ('Churned', 'Expired') THEN price
                WHEN status = 'Success' THEN discount_amount
                WHEN status = 'Failed' AND recovered = 0 THEN net_amount END)::DOUBLE
           AS total_leakage,
       total_leakage / nullif(total_revenue, 0) AS leakage_share_of_revenue
FROM facts LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_plans USING (plan_id)
GROUP BY 1, 2
