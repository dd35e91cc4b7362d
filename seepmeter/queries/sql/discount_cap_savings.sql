WITH trials AS (
    SELECT *, unnest([0.15, 0.30]) AS cap
    FROM (SELECT DISTINCT * FROM fact_payments)
    WHERE status = 'Success' AND gross_amount IS NOT NULL AND discount_amount IS NOT NULL
)
SELECT (100 * cap)::INTEGER AS cap_pct,
       plan_name,
       count(*) FILTER (discount_pct > cap) AS capped_payments,
       count(DISTINCT customer_id) FILTER (discount_pct > cap) AS customers_affected,
       coalesce(sum(discount_amount - round(gross_amount::DECIMAL(28, 2) * cap, 2))
                FILTER (discount_pct > cap), 0)::DOUBLE AS savings
FROM trials LEFT JOIN dim_plans USING (plan_id)
GROUP BY 1, 2
