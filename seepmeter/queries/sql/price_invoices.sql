SELECT attempt_id,
       gross::DOUBLE AS gross_amount,
       discount::DOUBLE AS discount_amount,
       (gross - discount)::DOUBLE AS net_amount
FROM (SELECT DISTINCT attempt_id,
             gross_amount AS gross,
             round(gross_amount::DECIMAL(28, 2) * coalesce(discount_pct, 0.0), 2) AS discount
      FROM charge_attempts)
