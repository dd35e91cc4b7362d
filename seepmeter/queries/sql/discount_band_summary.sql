WITH cents AS (
    SELECT CASE WHEN discount_pct = 0 THEN 'No Discount'
                WHEN discount_pct <= 0.15 THEN 'Low (<=15%)'
                WHEN discount_pct <= 0.30 THEN 'Medium (16-30%)'
                ELSE 'High (>30%)' END AS discount_band,
           count(*) AS payments,
           (100 * sum(gross_amount))::HUGEINT AS gross,
           (100 * sum(discount_amount))::HUGEINT AS given,
           (100 * sum(net_amount))::HUGEINT AS net
    FROM fact_payments
    WHERE status = 'Success'
    GROUP BY 1
)
SELECT discount_band,
       payments,
       net / 100 AS net_revenue,
       sign(given * gross) * ((20000 * abs(given) + abs(gross)) // nullif(2 * abs(gross), 0)) / 100
           AS effective_discount_pct
FROM cents
