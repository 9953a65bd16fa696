-- Net amounts per day and currency in fixed buckets, with a running balance.
WITH dated AS (
    SELECT *, CASE WHEN type = 'payout' THEN CAST(to_timestamp(available_on) AS DATE) ELSE CAST(created AS DATE) END AS "day"
    FROM ledger_entries
),
daily AS (
    SELECT "day", currency,
           coalesce(sum(CASE WHEN type = 'payout' THEN net END), 0) AS payouts,
           coalesce(sum(CASE WHEN type <> 'payout' THEN net END), 0) AS net_transactions,
           coalesce(sum(CASE WHEN type IN ('charge', 'payment') THEN net END), 0) AS payments,
           coalesce(sum(CASE WHEN type IN ('refund', 'payment_refund', 'payment_failure_refund') THEN net END), 0) AS refunds,
           coalesce(sum(CASE WHEN type = 'transfer' THEN net END), 0) AS transfers,
           coalesce(sum(CASE WHEN type = 'adjustment' AND starts_with(lower(description), 'chargeback withdrawal') THEN net END), 0) AS chargeback_withdrawals,
           coalesce(sum(CASE WHEN type = 'adjustment' AND starts_with(lower(description), 'chargeback reversal') THEN net END), 0) AS chargeback_reversals,
           coalesce(sum(CASE WHEN type = 'adjustment' AND description IS NOT NULL
                              AND NOT starts_with(lower(description), 'chargeback withdrawal')
                              AND NOT starts_with(lower(description), 'chargeback reversal') THEN net END), 0) AS other_adjustments,
           coalesce(sum(CASE WHEN type NOT IN ('payout', 'transfer', 'adjustment', 'charge', 'payment', 'refund',
                                               'payment_refund', 'payment_failure_refund') THEN net END), 0) AS other_transactions
    FROM dated GROUP BY "day", currency
)
SELECT "day", currency, CAST(payouts AS BIGINT) AS payouts, CAST(net_transactions AS BIGINT) AS net_transactions,
       CAST(payments AS BIGINT) AS payments, CAST(refunds AS BIGINT) AS refunds, CAST(transfers AS BIGINT) AS transfers,
       CAST(chargeback_withdrawals AS BIGINT) AS chargeback_withdrawals,
       CAST(chargeback_reversals AS BIGINT) AS chargeback_reversals,
       CAST(other_adjustments AS BIGINT) AS other_adjustments, CAST(other_transactions AS BIGINT) AS other_transactions,
       CAST(sum(payouts + net_transactions) OVER (PARTITION BY currency ORDER BY "day") AS BIGINT) AS balance
FROM daily
