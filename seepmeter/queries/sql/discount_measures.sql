SELECT region,
       strftime(payment_date, '%Y-%m') AS month,
       sum(gross_amount) FILTER (status = 'Success')::DOUBLE AS gross_revenue,
       sum(discount_amount) FILTER (status = 'Success')::DOUBLE AS total_discounts,
       total_discounts / nullif(gross_revenue, 0) AS effective_discount
FROM fact_payments LEFT JOIN dim_customers USING (customer_id)
GROUP BY 1, 2
