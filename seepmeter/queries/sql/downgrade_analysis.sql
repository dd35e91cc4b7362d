WITH moves AS (
    SELECT (SELECT plan_name FROM dim_plans WHERE plan_id = old_plan_id) AS from_plan,
           (SELECT plan_name FROM dim_plans WHERE plan_id = new_plan_id) AS to_plan,
           mrr_lost
    FROM fact_downgrades
)
SELECT from_plan,
       to_plan,
       count(*) AS downgrade_count,
       sum(mrr_lost)::DOUBLE AS monthly_mrr_lost,
       (12 * sum(mrr_lost))::DOUBLE AS annual_revenue_lost
FROM moves
WHERE from_plan IS NOT NULL AND to_plan IS NOT NULL
GROUP BY 1, 2
