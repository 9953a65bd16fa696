-- Box subscriptions active at each month start through 2025-01-01, by cadence and in total.
WITH v AS (
    SELECT DISTINCT ON (_id, _sdc_sequence) _id, _sdc_sequence, updatedat, formula, rate, startingat
    FROM subscription_log
),
spans AS (
    SELECT *, lead(updatedat) OVER (PARTITION BY _id ORDER BY _sdc_sequence) AS valid_to FROM v
),
months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(m)
),
states AS (
    SELECT m.month, s._id, s.formula, s.rate, s.startingat
    FROM months m JOIN spans s
      ON s.updatedat <= CAST(m.month AS TIMESTAMPTZ)
     AND (s.valid_to IS NULL OR CAST(m.month AS TIMESTAMPTZ) < s.valid_to)
),
active AS (
    SELECT * FROM states WHERE formula = 'subscription' AND startingat IS NOT NULL
)
SELECT month, coalesce(rate, 'unknown') AS rate, CAST(count(DISTINCT _id) AS BIGINT) AS active_subscriptions
FROM active GROUP BY 1, 2
UNION ALL
SELECT month, 'all', CAST(count(DISTINCT _id) AS BIGINT) FROM active GROUP BY 1
