SELECT DISTINCT renewal_id,
       subscription_id,
       coalesce(status IN ('Churned', 'Expired')
                AND renewal_date >= coalesce(end_date, DATE '2024-12-31')
                                    - if(billing_cycle = 'Monthly', 30, 365), false) AS lapsed,
       if(lapsed, 0, renewed) AS renewed
FROM fact_renewals LEFT JOIN fact_subscriptions USING (subscription_id)
