-- kinds has a letter per column: text, date, money, fraction or integer.
WITH layouts(table_name, kinds, header) AS (
    VALUES
        ('dim_plans', 'tttmi',
         'plan_id,plan_name,billing_cycle,monthly_price,tier_rank'),
        ('dim_customers', 'tdttt',
         'customer_id,signup_date,region,segment,acquisition_channel'),
        ('fact_subscriptions', 'ttttdtdtmmi',
         'subscription_id,customer_id,plan_id,billing_cycle,start_date,status,end_date,'
         || 'cancel_reason,current_monthly_value,mrr,auto_renew'),
        ('fact_payments', 'tttttdmfmmttii',
         'payment_id,subscription_id,customer_id,plan_id,billing_cycle,payment_date,gross_amount,'
         || 'discount_pct,discount_amount,net_amount,status,failure_reason,retry_count,recovered'),
        ('fact_downgrades', 'tttdttmmm',
         'downgrade_id,subscription_id,customer_id,downgrade_date,old_plan_id,new_plan_id,'
         || 'old_mrr,new_mrr,mrr_lost'),
        ('fact_renewals', 'tttdtim',
         'renewal_id,subscription_id,customer_id,renewal_date,plan_id,renewed,mrr')
),
sound_files AS (
    SELECT DISTINCT table_name, file_name, kinds
    FROM csv_lines JOIN layouts USING (table_name)
    WHERE line_no = 1 AND raw_line = header
),
split AS (
    SELECT *,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),)+') AS well_quoted
    FROM csv_lines LEFT JOIN sound_files USING (table_name, file_name)
),
checked AS (
    SELECT *,
           CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
                WHEN line_no = 1 THEN 'header'
                WHEN kinds IS NULL THEN 'bad_file'
                WHEN NOT well_quoted OR len(fields) <> len(kinds) THEN 'bad_shape'
                WHEN fields[1] IS NULL THEN 'missing_key'
                WHEN list_contains([f IS NULL OR CASE kinds[i]
                        WHEN 'd' THEN regexp_full_match(f, '\d{4}-\d\d-\d\d')
                                      AND f >= '0001' AND try_cast(f AS DATE) IS NOT NULL
                        WHEN 'm' THEN regexp_full_match(f, '-?0*\d{1,16}(\.\d{1,2})?')
                        WHEN 'f' THEN regexp_full_match(f, '-?0*\d(\.\d{1,4})?')
                        WHEN 'i' THEN regexp_full_match(f, '-?\d+')
                                      AND try_cast(f AS INTEGER) IS NOT NULL
                        ELSE true END FOR f, i IN fields], false) THEN 'bad_value'
                ELSE 'loaded' END AS verdict
    FROM split
)
SELECT table_name, file_name, verdict, count(*) AS line_count FROM checked GROUP BY 1, 2, 3
