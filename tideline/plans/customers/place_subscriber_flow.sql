-- Active, gained and lost box subscriptions per pickup point and month start through 2025-01-01.
WITH v AS (
    SELECT DISTINCT ON (_id, _sdc_sequence) _id, _sdc_sequence, updatedat, formula, startingat, place._id AS place_id
    FROM subscription_log
),
spans AS (
    SELECT *, lead(updatedat) OVER (PARTITION BY _id ORDER BY _sdc_sequence) AS valid_to FROM v
),
months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(m)
),
active AS (
    SELECT DISTINCT s._id, s.place_id, m.month
    FROM months m JOIN spans s
      ON s.updatedat <= CAST(m.month AS TIMESTAMPTZ)
     AND (s.valid_to IS NULL OR CAST(m.month AS TIMESTAMPTZ) < s.valid_to)
    WHERE s.formula = 'subscription' AND s.startingat IS NOT NULL
),
prev AS (
    SELECT _id, place_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month FROM active
    WHERE month + INTERVAL 1 MONTH <= DATE '2025-01-01'
),
both_sides AS (
    SELECT coalesce(a._id, p._id) AS _id, coalesce(a.place_id, p.place_id) AS place_id,
           coalesce(a.month, p.month) AS month, a._id IS NOT NULL AS is_now, p._id IS NOT NULL AS was
    FROM active a FULL JOIN prev p
      ON a._id = p._id AND a.place_id IS NOT DISTINCT FROM p.place_id AND a.month = p.month
)
SELECT place_id, month, CAST(count(*) FILTER (WHERE is_now) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE is_now AND NOT was) AS BIGINT) AS gained,
       CAST(count(*) FILTER (WHERE was AND NOT is_now) AS BIGINT) AS lost
FROM both_sides GROUP BY place_id, month
