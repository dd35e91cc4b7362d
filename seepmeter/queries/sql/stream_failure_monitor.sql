WITH counted AS (
    SELECT status,
           net_amount,
           time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM (SELECT DISTINCT * FROM payment_feed)
    WHERE op <> 'delete'
      AND status IN ('Success', 'Failed')
      AND recovered IS DISTINCT FROM 1
      AND received_at <= event_time + INTERVAL 2 HOUR
)
SELECT window_start,
       count(*) AS attempts,
       count(*) FILTER (status = 'Failed') AS failed_count,
       coalesce(sum(net_amount) FILTER (status = 'Failed'), 0)::DOUBLE AS failed_revenue,
       attempts >= 20 AND 100 * failed_count > 15 * attempts AS alert
FROM counted
GROUP BY 1
