SELECT segment,
       CASE WHEN DATE '2024-12-31' - payment_date <= 30 THEN 'up to 30 days'
            WHEN DATE '2024-12-31' - payment_date <= 60 THEN 'up to 60 days'
            WHEN DATE '2024-12-31' - payment_date <= 90 THEN 'up to 90 days'
            WHEN payment_date IS NOT NULL THEN 'over 90 days' END AS age_band,
       count(*) AS open_count,
       coalesce(sum(net_amount), 0)::DOUBLE AS open_amount
FROM (SELECT DISTINCT * FROM fact_payments) LEFT JOIN dim_customers USING (customer_id)
WHERE status = 'Failed' AND recovered = 0 AND coalesce(payment_date <= DATE '2024-12-31', true)
GROUP BY 1, 2
