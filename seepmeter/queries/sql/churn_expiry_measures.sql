SELECT acquisition_channel,
       dim_plans.billing_cycle,
       count(*) FILTER (status = 'Churned') AS churned_subscribers,
       sum(mrr) FILTER (status = 'Churned')::DOUBLE AS churned_mrr,
       count(*) FILTER (status IN ('Churned', 'Expired')) / count(*) AS churn_rate,
       count(*) FILTER (status = 'Expired') AS expired_subscriptions,
       sum(mrr) FILTER (status = 'Expired')::DOUBLE AS missed_renewal_mrr,
       (12 * sum(mrr) FILTER (status = 'Expired'))::DOUBLE AS missed_renewal_arr
FROM fact_subscriptions
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_plans USING (plan_id)
GROUP BY 1, 2
