SELECT DISTINCT subscription_id,
       held.plan_id,
       offered.plan_id AS candidate_plan_id,
       (held.monthly_price - offered.monthly_price)::DOUBLE AS mrr_at_risk
FROM fact_subscriptions
JOIN dim_plans AS held USING (plan_id)
JOIN dim_plans AS offered
  ON offered.billing_cycle = held.billing_cycle AND offered.tier_rank < held.tier_rank
WHERE status = 'Active'
