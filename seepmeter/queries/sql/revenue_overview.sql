SELECT sum(net_amount)::DOUBLE AS total_revenue_collected,
       sum(mrr)::DOUBLE AS current_mrr,
       (12 * sum(mrr))::DOUBLE AS current_arr,
       count(subscription_id) AS active_subscribers,
       sum(discount_amount)::DOUBLE AS total_discounts_given
FROM (SELECT net_amount, discount_amount FROM fact_payments WHERE status = 'Success'
      UNION ALL BY NAME
      SELECT subscription_id, mrr FROM fact_subscriptions WHERE status = 'Active')
