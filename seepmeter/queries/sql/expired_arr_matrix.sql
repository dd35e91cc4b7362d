SELECT segment,
       (12 * sum(mrr) FILTER (region = 'Northmoor'))::DOUBLE AS northmoor,
       (12 * sum(mrr) FILTER (region = 'Eastshore'))::DOUBLE AS eastshore,
       (12 * sum(mrr) FILTER (region = 'Southvale'))::DOUBLE AS southvale,
       (12 * sum(mrr) FILTER (region = 'Westridge'))::DOUBLE AS westridge,
       (12 * sum(mrr) FILTER (region = 'Outer Isles'))::DOUBLE AS outer_isles,
       (12 * sum(mrr) FILTER (coalesce(region, '') NOT IN
           ('Northmoor', 'Eastshore', 'Southvale', 'Westridge', 'Outer Isles')))::DOUBLE
           AS other_regions
FROM fact_subscriptions JOIN dim_customers USING (customer_id)
WHERE status = 'Expired'
GROUP BY 1
