WITH intake AS (
    SELECT payment_date,
           if(coalesce(plan.billing_cycle, paid.billing_cycle) = 'Monthly', 30, 365) AS days,
           (100 * coalesce(sum(net_amount), 0))::HUGEINT AS cents
    FROM (SELECT DISTINCT * FROM fact_payments) AS paid LEFT JOIN dim_plans AS plan USING (plan_id)
    WHERE status = 'Success' AND payment_date IS NOT NULL
    GROUP BY 1, 2
),
daily AS (
    SELECT date_trunc('month', payment_date + n::INTEGER) AS m,
           if(n = 0, cents, 0) AS came_in,
           sign(cents) * ((2 * abs(cents) * (n + 1) + days) // (2 * days)
                          - (2 * abs(cents) * n + days) // (2 * days)) AS used_up
    FROM (SELECT *, unnest(range(days)) AS n FROM intake)
),
calendar AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM daily)
SELECT strftime(m, '%Y-%m') AS month,
       coalesce(sum(came_in), 0) / 100 AS collected,
       coalesce(sum(used_up), 0) / 100 AS earned,
       sum(sum(came_in - used_up)) OVER (ORDER BY m) / 100 AS deferred
FROM calendar LEFT JOIN daily USING (m)
GROUP BY m
