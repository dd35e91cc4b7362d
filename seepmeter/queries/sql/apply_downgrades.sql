WITH latest AS (
    SELECT subscription_id, change_id, new_plan_id, taken.monthly_price
    FROM plan_changes
    JOIN dim_plans AS held ON held.plan_id = old_plan_id
    JOIN dim_plans AS taken ON taken.plan_id = new_plan_id
    WHERE taken.billing_cycle = held.billing_cycle AND taken.tier_rank < held.tier_rank
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id ORDER BY change_date DESC NULLS LAST, change_id DESC) = 1
)
SELECT DISTINCT subscription_id,
       coalesce(new_plan_id, plan_id) AS plan_id,
       coalesce(monthly_price, mrr)::DOUBLE AS mrr,
       current_monthly_value::DOUBLE AS current_monthly_value,
       change_id AS applied_change_id
FROM fact_subscriptions LEFT JOIN latest USING (subscription_id)
