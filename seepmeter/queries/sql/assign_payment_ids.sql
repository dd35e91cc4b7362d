SELECT attempt_id,
       row_number() OVER (ORDER BY subscription_id, charge_date NULLS LAST, attempt_id)
           AS sequence_no,
       printf('PAY%07d', sequence_no) AS payment_id
FROM (SELECT DISTINCT * FROM charge_attempts)
