WITH leaks AS (
    SELECT customer_id, mrr AS amount FROM fact_subscriptions WHERE status IN ('Churned', 'Expired')
    UNION ALL
    SELECT customer_id, mrr_lost FROM fact_downgrades
    UNION ALL
    SELECT customer_id,
           CASE WHEN status = 'Success' THEN discount_amount
                WHEN status = 'Failed' AND recovered = 0 THEN net_amount END
    FROM fact_payments
),
ranked AS (
    SELECT customer_id,
           sum(amount) AS total,
           row_number() OVER worst_first AS place,
           sum(sum(amount)) OVER worst_first AS cumulative,
           sum(sum(amount)) OVER () AS grand
    FROM leaks
    GROUP BY customer_id
    HAVING sum(amount) > 0
    WINDOW worst_first AS (ORDER BY sum(amount) DESC, customer_id)
)
SELECT customer_id,
       place AS position,
       total::DOUBLE AS total_leakage,
       cumulative::DOUBLE / grand::DOUBLE AS cumulative_share
FROM ranked
WHERE place <= (SELECT min(place) FROM ranked WHERE 5 * cumulative >= 4 * grand)
