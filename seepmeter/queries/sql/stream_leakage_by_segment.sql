SELECT segment,
       strftime(payment_date, '%Y-%m') AS month,
       count(*) AS payments,
       coalesce(sum(net_amount) FILTER (status = 'Success'), 0)::DOUBLE AS total_revenue,
       coalesce(sum(discount_amount) FILTER (status = 'Success'), 0)::DOUBLE AS discount_loss,
       coalesce(sum(net_amount) FILTER (status = 'Failed' AND recovered = 0), 0)::DOUBLE
           AS failed_payment_loss
FROM (SELECT DISTINCT * FROM fact_payments) LEFT JOIN dim_customers USING (customer_id)
GROUP BY 1, 2
