SELECT month,
       count(*) AS churned_subs,
       coalesce(sum(mrr), 0)::DOUBLE AS churned_mrr_lost,
       (SELECT count(*) FROM fact_subscriptions
        WHERE strftime(start_date, '%Y-%m') = month) AS new_subs
FROM (SELECT strftime(end_date, '%Y-%m') AS month, mrr
      FROM fact_subscriptions WHERE status = 'Churned')
WHERE month IS NOT NULL
GROUP BY month
