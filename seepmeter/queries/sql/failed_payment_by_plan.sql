SELECT plan_name,
       dim_plans.billing_cycle,
       count(*) AS failed_count,
       sum(net_amount)::DOUBLE AS failed_revenue,
       coalesce(sum(net_amount) FILTER (recovered = 0), 0)::DOUBLE AS unrecovered_revenue
FROM fact_payments JOIN dim_plans USING (plan_id)
WHERE status = 'Failed'
GROUP BY 1, 2
