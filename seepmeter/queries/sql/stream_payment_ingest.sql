SELECT DISTINCT event_id,
       payment_id,
       op,
       event_time::DATE AS event_date,
       floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000)::BIGINT AS delay_seconds,
       delay_seconds > 7200 AS is_late
FROM payment_feed
