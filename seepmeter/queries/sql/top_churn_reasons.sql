SELECT row_number() OVER (ORDER BY count(*) DESC, cancel_reason NULLS LAST)::INTEGER AS position,
       cancel_reason,
       count(*) AS churned_customers,
       sum(mrr)::DOUBLE AS mrr_lost
FROM fact_subscriptions
WHERE status = 'Churned'
GROUP BY cancel_reason
ORDER BY 1
LIMIT 3
