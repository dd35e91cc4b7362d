WITH subscriptions AS (SELECT DISTINCT * FROM fact_subscriptions WHERE start_date IS NOT NULL),
moves AS (
    SELECT d.*,
           end_date,
           row_number() OVER (PARTITION BY subscription_id ORDER BY downgrade_date, downgrade_id)
               AS n
    FROM (SELECT DISTINCT * FROM fact_downgrades) AS d JOIN subscriptions USING (subscription_id)
    WHERE downgrade_date >= start_date
),
versions(subscription_id, n, plan_id, price, valid_from, end_date) AS (
    SELECT subscription_id, 1, if(n = 1, old_plan_id, plan_id), if(n = 1, old_mrr, mrr),
           start_date, subscriptions.end_date
    FROM subscriptions LEFT JOIN (FROM moves WHERE n = 1) USING (subscription_id)
    UNION ALL
    SELECT subscription_id, n + 1, new_plan_id, new_mrr, downgrade_date, end_date FROM moves
)
SELECT subscription_id,
       n::INTEGER AS version,
       plan_id,
       price::DOUBLE AS mrr,
       valid_from,
       coalesce(lead(valid_from) OVER later, if(end_date < valid_from, valid_from, end_date))
           AS valid_to,
       lead(n) OVER later IS NULL AS is_last
FROM versions
WINDOW later AS (PARTITION BY subscription_id ORDER BY n)
