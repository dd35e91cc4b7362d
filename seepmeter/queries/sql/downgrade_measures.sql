SELECT segment,
       plan_name,
       count(*) AS downgrade_count,
       sum(mrr_lost)::DOUBLE AS downgrade_mrr,
       (12 * sum(mrr_lost))::DOUBLE AS downgrade_annual_loss
FROM fact_downgrades
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_plans ON plan_id = old_plan_id
GROUP BY 1, 2
