SELECT attempt_id, 'Failed' AS status, gateway_reason AS failure_reason, retry_count, recovered
FROM charge_attempts WHERE failed
UNION
SELECT attempt_id, 'Success', NULL, 0, 0 FROM charge_attempts WHERE NOT failed
UNION
SELECT attempt_id, NULL, NULL, NULL, NULL FROM charge_attempts WHERE failed IS NULL
