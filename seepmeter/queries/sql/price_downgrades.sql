SELECT DISTINCT change_id,
       subscription_id,
       if(change_date > DATE '2024-12-31', DATE '2024-12-31', change_date) AS downgrade_date,
       old_plan_id,
       new_plan_id,
       held.monthly_price::DOUBLE AS old_mrr,
       taken.monthly_price::DOUBLE AS new_mrr,
       (held.monthly_price - taken.monthly_price)::DOUBLE AS mrr_lost
FROM plan_changes
JOIN dim_plans AS held ON held.plan_id = old_plan_id
JOIN dim_plans AS taken ON taken.plan_id = new_plan_id
WHERE taken.billing_cycle = held.billing_cycle AND taken.tier_rank < held.tier_rank
