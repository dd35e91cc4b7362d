WITH spans AS (
    SELECT *,
           CASE WHEN status IN ('Churned', 'Expired') AND end_date <= DATE '2024-12-31'
                THEN greatest(end_date, start_date) END AS last_day
    FROM (SELECT DISTINCT * FROM fact_subscriptions)
    WHERE start_date <= DATE '2024-12-31'
),
departures AS (
    SELECT customer_id,
           last_day AS left_on,
           first(status ORDER BY subscription_id DESC) AS status,
           first(cancel_reason ORDER BY subscription_id DESC) AS cancel_reason,
           coalesce(sum(mrr), 0)::DOUBLE AS mrr_lost
    FROM spans AS ended
    WHERE last_day IS NOT NULL
      AND NOT EXISTS (FROM spans AS other
                      WHERE other.customer_id = ended.customer_id
                        AND other.start_date <= ended.last_day + 1
                        AND coalesce(other.last_day > ended.last_day, true))
    GROUP BY 1, 2
),
comebacks AS (
    SELECT *,
           (SELECT min(start_date) FROM spans
            WHERE customer_id = d.customer_id AND start_date > d.left_on) AS returned_on
    FROM departures AS d
)
SELECT *,
       (returned_on - left_on)::INTEGER AS days_away,
       (SELECT sum(coalesce(current_monthly_value, 0)) FROM spans
        WHERE customer_id = c.customer_id AND start_date = c.returned_on)::DOUBLE AS mrr_regained
FROM comebacks AS c
