SELECT row_number() OVER (ORDER BY count(*) DESC, failure_reason NULLS LAST)::INTEGER AS position,
       failure_reason,
       count(*) AS occurrences,
       sum(net_amount)::DOUBLE AS revenue_at_risk
FROM fact_payments
WHERE status = 'Failed'
GROUP BY failure_reason
ORDER BY 1
LIMIT 3
