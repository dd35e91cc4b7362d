WITH winners AS (
    SELECT * FROM subscription_feed
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id ORDER BY event_time DESC, event_id DESC) = 1
),
merged AS (
    SELECT * FROM winners WHERE op <> 'delete'
    UNION ALL BY NAME
    SELECT DISTINCT * FROM fact_subscriptions ANTI JOIN winners USING (subscription_id)
)
SELECT subscription_id,
       customer_id,
       plan_id,
       billing_cycle,
       start_date,
       status,
       end_date,
       cancel_reason,
       current_monthly_value::DOUBLE AS current_monthly_value,
       mrr::DOUBLE AS mrr,
       auto_renew,
       event_id AS last_event_id
FROM merged
