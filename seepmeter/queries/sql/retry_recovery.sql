WITH failed AS (
    SELECT *, avg(if(recovered = 1, 1, 0)) OVER (PARTITION BY failure_reason) AS reason_share
    FROM (SELECT DISTINCT * FROM fact_payments WHERE status = 'Failed')
)
SELECT failure_reason,
       retry_count,
       count(*) AS failed_count,
       count(*) FILTER (recovered = 1) AS recovered_count,
       coalesce(sum(net_amount) FILTER (recovered = 1), 0)::DOUBLE AS recovered_revenue,
       recovered_count / failed_count AS recovery_share,
       max(reason_share) AS reason_recovery_share
FROM failed
GROUP BY 1, 2
