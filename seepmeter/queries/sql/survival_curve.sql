WITH observed AS (
    SELECT segment,
           (status IN ('Churned', 'Expired') AND end_date <= DATE '2024-12-31') IS TRUE AS is_lost,
           if(is_lost, end_date, DATE '2024-12-31') - start_date AS days
    FROM (SELECT DISTINCT * FROM fact_subscriptions) LEFT JOIN dim_customers USING (customer_id)
),
periods AS (
    SELECT segment,
           n::INTEGER AS period,
           count(*) AS at_risk,
           count(*) FILTER (is_lost AND n = days // 30) AS lost
    FROM (SELECT *, unnest(generate_series(0, days // 30)) AS n FROM observed WHERE days >= 0)
    GROUP BY 1, 2
)
SELECT *,
       list_product(list(1 - lost / at_risk) OVER (PARTITION BY segment ORDER BY period))
           AS survival
FROM periods
