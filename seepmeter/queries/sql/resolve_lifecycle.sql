SELECT subscription_id,
       CASE WHEN outcome IN ('churned', 'payment_failed_churn') THEN 'Churned'
            WHEN outcome = 'expired' THEN 'Expired'
            ELSE 'Active' END AS status,
       CASE WHEN status <> 'Active'
            THEN least(start_date + 30 * months_active, DATE '2024-12-31') END AS end_date,
       CASE outcome WHEN 'payment_failed_churn' THEN 'Payment Failure'
                    WHEN 'churned' THEN stated_reason END AS cancel_reason,
       if(outcome = 'expired', 0, auto_renew) AS auto_renew
FROM subscription_intake
