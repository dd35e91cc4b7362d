SELECT renewal_id,
       r.subscription_id,
       renewal_date,
       mrr::DOUBLE AS mrr,
       count(DISTINCT payment_id) AS attempts
FROM fact_renewals AS r
LEFT JOIN fact_payments AS p
  ON p.subscription_id = r.subscription_id
 AND payment_date BETWEEN renewal_date AND renewal_date + 7
WHERE renewed = 1 AND renewal_date IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (status = 'Success' OR status = 'Failed' AND recovered = 1) = 0
