SELECT CASE cancel_reason WHEN 'Payment Failure' THEN 'involuntary' ELSE 'voluntary' END
           AS churn_type,
       count(*) AS churned_subs,
       sum(mrr)::DOUBLE AS mrr_lost
FROM fact_subscriptions
WHERE status = 'Churned'
GROUP BY 1
