WITH RECURSIVE states AS (SELECT * FROM dim_plans WHERE billing_cycle = 'Monthly'),
moves AS (
    SELECT plan_id,
           lead(plan_id) OVER (PARTITION BY subscription_id ORDER BY renewal_date, renewal_id)
               AS target
    FROM (SELECT DISTINCT * FROM fact_renewals) SEMI JOIN states USING (plan_id)
    WHERE renewal_date IS NOT NULL
    QUALIFY target IS NOT NULL OR subscription_id IN (
        SELECT subscription_id FROM fact_subscriptions WHERE status IN ('Churned', 'Expired'))
),
shares AS (
    SELECT plan_id, target, count(*) / sum(count(*)) OVER (PARTITION BY plan_id) AS share
    FROM moves
    GROUP BY 1, 2
    UNION ALL
    SELECT plan_id, plan_id, if(plan_id IN (SELECT plan_id FROM moves), 0, 1) FROM states
),
projected(plan_id, step, expected_subs) AS (
    SELECT plan_id, 0, count(DISTINCT subscription_id) FILTER (status = 'Active')::DOUBLE
    FROM states LEFT JOIN fact_subscriptions USING (plan_id)
    GROUP BY 1
    UNION ALL
    SELECT target, step + 1, sum(expected_subs * share)
    FROM projected JOIN shares USING (plan_id)
    WHERE step < 12 AND target IS NOT NULL
    GROUP BY 1, 2
)
SELECT plan_id, step, expected_subs, expected_subs * monthly_price AS expected_mrr
FROM projected JOIN states USING (plan_id)
