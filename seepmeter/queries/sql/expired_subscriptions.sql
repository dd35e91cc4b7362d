SELECT segment,
       region,
       count(*) AS expired_subs,
       sum(mrr)::DOUBLE AS missed_mrr,
       (12 * sum(mrr))::DOUBLE AS missed_arr,
       round(avg(end_date - start_date)) + 0 AS avg_lifetime_days
FROM fact_subscriptions JOIN dim_customers USING (customer_id)
WHERE status = 'Expired'
GROUP BY 1, 2
