WITH days AS (
    SELECT payment_date, count(*) AS attempts, count(*) FILTER (status = 'Failed') AS failed_count
    FROM (SELECT DISTINCT * FROM fact_payments)
    GROUP BY 1
),
compared AS (
    SELECT today.*, sum(past.attempts) AS tried, sum(past.failed_count) AS failed
    FROM days AS today JOIN days AS past ON today.payment_date - past.payment_date BETWEEN 1 AND 28
    GROUP BY ALL
),
-- The four cells of the table of period by outcome, and what one common rate would put in them.
cells AS (
    SELECT *,
           (failed_count + failed) / (attempts + tried) AS rate,
           unnest([failed_count, attempts - failed_count, failed, tried - failed]) AS seen,
           unnest([attempts * rate, attempts * (1 - rate), tried * rate, tried * (1 - rate)]) AS due
    FROM compared
)
SELECT payment_date,
       attempts,
       failed_count,
       failed / tried AS baseline_rate,
       round(sqrt(2 * abs(sum(if(seen > 0, seen * ln(seen / due), 0)))), 6) AS z_score
FROM cells
WHERE failed_count / attempts > failed / tried
GROUP BY ALL
HAVING z_score >= 4
