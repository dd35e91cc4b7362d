WITH customers AS (
    SELECT *
    FROM (SELECT customer_id FROM dim_customers
          UNION SELECT customer_id FROM fact_subscriptions
          UNION SELECT customer_id FROM fact_payments
          UNION SELECT customer_id FROM fact_downgrades
          UNION SELECT customer_id FROM fact_renewals)
    LEFT JOIN dim_customers USING (customer_id)
),
cells AS (
    SELECT 'dim_customers' AS table_name,
           unnest(['region', 'segment', 'acquisition_channel']) AS column_name,
           unnest([region, segment, acquisition_channel]) AS spelling
    FROM customers
    UNION ALL
    SELECT 'fact_subscriptions',
           unnest(['billing_cycle', 'status', 'cancel_reason']),
           unnest([billing_cycle, status, cancel_reason])
    FROM (SELECT DISTINCT * FROM fact_subscriptions)
    UNION ALL
    SELECT 'fact_payments',
           unnest(['billing_cycle', 'status', 'failure_reason']),
           unnest([billing_cycle, status, failure_reason])
    FROM (SELECT DISTINCT * FROM fact_payments)
),
tallied AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, trimmed) AS uses
    FROM (SELECT *, nullif(trim(spelling, ' '), '') AS trimmed FROM cells)
),
cleaned AS (
    SELECT *,
           first(trimmed) OVER (PARTITION BY table_name, column_name, lower(trimmed)
                                ORDER BY uses DESC, trimmed) AS label
    FROM tallied
)
SELECT table_name,
       column_name,
       label,
       count(*) AS row_count,
       count(*) FILTER (label IS DISTINCT FROM spelling) AS mended_count
FROM cleaned
GROUP BY 1, 2, 3
