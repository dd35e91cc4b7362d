WITH winners AS (
    SELECT * FROM payment_feed
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY event_time DESC, event_id DESC) = 1
),
merged AS (
    SELECT * FROM winners WHERE op <> 'delete'
    UNION ALL BY NAME
    SELECT DISTINCT * FROM fact_payments ANTI JOIN winners USING (payment_id)
)
SELECT payment_id,
       subscription_id,
       customer_id,
       plan_id,
       billing_cycle,
       payment_date,
       gross_amount::DOUBLE AS gross_amount,
       discount_pct::DOUBLE AS discount_pct,
       discount_amount::DOUBLE AS discount_amount,
       net_amount::DOUBLE AS net_amount,
       status,
       failure_reason,
       retry_count,
       recovered,
       event_id AS last_event_id
FROM merged
