SELECT acquisition_channel,
       plan_name,
       count(*) FILTER (status = 'Failed') AS failed_payments,
       failed_payments / count(*) AS payment_failure_rate,
       sum(net_amount) FILTER (status = 'Failed')::DOUBLE AS failed_revenue,
       sum(net_amount) FILTER (status = 'Failed' AND recovered = 1)::DOUBLE AS recovered_revenue,
       sum(net_amount) FILTER (status = 'Failed' AND recovered = 0)::DOUBLE AS unrecovered_revenue,
       recovered_revenue / nullif(failed_revenue, 0) AS recovery_rate
FROM fact_payments LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_plans USING (plan_id)
GROUP BY 1, 2
