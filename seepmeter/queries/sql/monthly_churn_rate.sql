WITH openings AS (
    SELECT segment,
           status,
           CASE WHEN status IN ('Churned', 'Expired') THEN end_date END AS ended,
           unnest(generate_series(date_trunc('month', start_date), DATE '2024-12-01',
                                  INTERVAL 1 MONTH)) AS m,
           start_date
    FROM (SELECT DISTINCT * FROM fact_subscriptions) LEFT JOIN dim_customers USING (customer_id)
)
SELECT segment,
       strftime(m, '%Y-%m') AS month,
       count(*) AS opening_subs,
       count(*) FILTER (status = 'Churned' AND ended <= last_day(m)) AS churned_subs,
       count(*) FILTER (status = 'Expired' AND ended <= last_day(m)) AS expired_subs,
       churned_subs / opening_subs AS churn_rate
FROM openings
WHERE start_date < m AND (ended IS NULL OR ended >= m)
GROUP BY 1, 2
