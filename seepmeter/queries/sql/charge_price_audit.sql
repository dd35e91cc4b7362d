WITH placed AS (
    SELECT payment_id,
           subscription_id,
           gross_amount AS gross,
           CASE WHEN bool_or(downgrade_date <= payment_date)
                THEN last(new_plan_id ORDER BY downgrade_date, downgrade_id)
                     FILTER (downgrade_date <= payment_date)
                WHEN count(downgrade_date) > 0
                THEN first(old_plan_id ORDER BY downgrade_date NULLS LAST, downgrade_id)
                ELSE s.plan_id END AS plan_in_force
    FROM fact_payments
    JOIN fact_subscriptions AS s USING (subscription_id)
    LEFT JOIN fact_downgrades USING (subscription_id)
    WHERE payment_date IS NOT NULL
    GROUP BY 1, 2, 3, s.plan_id
),
prices AS (
    SELECT plan_id AS plan_in_force, monthly_price * if(billing_cycle = 'Annual', 12, 1) AS price
    FROM dim_plans
)
SELECT payment_id,
       subscription_id,
       plan_in_force,
       gross::DOUBLE AS gross_amount,
       price::DOUBLE AS expected_amount,
       (price - gross)::DOUBLE AS shortfall
FROM placed JOIN prices USING (plan_in_force)
WHERE gross <> price
