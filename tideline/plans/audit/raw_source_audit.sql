-- Rows, NULL keys, distinct keys and repeated rows of every raw source.
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(null_keys AS BIGINT) AS null_keys,
       CAST(distinct_keys AS BIGINT) AS distinct_keys, CAST(repeated_rows AS BIGINT) AS repeated_rows
FROM (
SELECT 'sale_docs' AS table_name, count(*) AS rows, count(*) - count(_id) AS null_keys, count(DISTINCT _id) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_docs)) AS repeated_rows FROM sale_docs
UNION ALL SELECT 'subscription_log', count(*), count(*) - count(_id), count(DISTINCT _id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscription_log)) FROM subscription_log
UNION ALL SELECT 'app_accounts', count(*), count(*) - count(_id), count(DISTINCT _id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_accounts)) FROM app_accounts
UNION ALL SELECT 'pickup_points', count(*), count(*) - count(_id), count(DISTINCT _id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pickup_points)) FROM pickup_points
UNION ALL SELECT 'offering_docs', count(*), count(*) - count(_id), count(DISTINCT _id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offering_docs)) FROM offering_docs
UNION ALL SELECT 'stock_lots', count(*), count(*) - count(_id), count(DISTINCT _id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_lots)) FROM stock_lots
UNION ALL SELECT 'charges', count(*), count(*) - count(id), count(DISTINCT id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charges)) FROM charges
UNION ALL SELECT 'invoice_lines', count(*), count(*) - count(id), count(DISTINCT id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) FROM invoice_lines
UNION ALL SELECT 'ledger_entries', count(*), count(*) - count(id), count(DISTINCT id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_entries)) FROM ledger_entries
UNION ALL SELECT 'web_events', count(*), count(*) - count(event_date), count(DISTINCT event_date),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_events)) FROM web_events
UNION ALL SELECT 'postcode_areas', count(*), count(*) - count(code_postal), count(DISTINCT code_postal),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postcode_areas)) FROM postcode_areas
UNION ALL SELECT 'quality_scores', count(*), count(*) - count(product), count(DISTINCT product),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quality_scores)) FROM quality_scores
)
