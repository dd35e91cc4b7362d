WITH first_payments AS (
    SELECT subscription_id, discount_pct
    FROM fact_payments
    WHERE status = 'Success' AND payment_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY payment_date, payment_id) = 1
),
rates AS (
    SELECT strftime(start_date, '%Y-%m') AS start_month,
           CASE WHEN discount_pct = 0 THEN 'No Discount'
                WHEN discount_pct <= 0.15 THEN 'Low (<=15%)'
                WHEN discount_pct <= 0.30 THEN 'Medium (16-30%)'
                ELSE 'High (>30%)' END AS discount_band,
           count(*) AS subscriptions,
           count(*) FILTER (status = 'Active') / count(*) AS retention_rate
    FROM (SELECT DISTINCT * FROM fact_subscriptions) JOIN first_payments USING (subscription_id)
    WHERE start_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT rates.*, rates.retention_rate / nullif(plain.retention_rate, 0) AS lift
FROM rates
LEFT JOIN rates AS plain
  ON plain.start_month = rates.start_month AND plain.discount_band = 'No Discount'
