SELECT customer_id, signup_date, (DATE '2024-12-31' - signup_date)::INTEGER AS tenure_days
FROM dim_customers
