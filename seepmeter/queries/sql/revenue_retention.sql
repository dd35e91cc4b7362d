WITH live AS (
    SELECT segment,
           coalesce(mrr, 0) + (SELECT coalesce(sum(mrr_lost), 0)
                               FROM (SELECT DISTINCT * FROM fact_downgrades) AS d
                               WHERE d.subscription_id = s.subscription_id
                                 AND downgrade_date > DATE '2024-12-31') AS present,
           (SELECT coalesce(sum(mrr_lost), 0)
            FROM (SELECT DISTINCT * FROM fact_downgrades) AS d
            WHERE d.subscription_id = s.subscription_id
              AND DATE '2024-12-31' - downgrade_date BETWEEN 0 AND 364) AS downgraded,
           CASE WHEN status IN ('Churned', 'Expired') THEN end_date END AS ended
    FROM (SELECT DISTINCT * FROM fact_subscriptions) AS s
    LEFT JOIN dim_customers USING (customer_id)
    WHERE start_date <= DATE '2024-12-31' - 365
      AND (ended IS NULL OR ended > DATE '2024-12-31' - 365)
)
SELECT segment,
       sum(present + downgraded)::DOUBLE AS opening_mrr,
       sum(downgraded)::DOUBLE AS downgrade_mrr,
       sum(if(ended <= DATE '2024-12-31', present, 0))::DOUBLE AS lost_mrr,
       sum(if(ended <= DATE '2024-12-31', 0, present))::DOUBLE AS retained_mrr,
       retained_mrr / nullif(opening_mrr, 0) AS revenue_retention
FROM live
GROUP BY 1
