WITH versions AS (
    SELECT _id AS subscription_id, updatedat, _sdc_sequence, startingat IS NOT NULL AS active FROM subscription_log
    UNION
    SELECT _id, updatedat, _sdc_sequence, startingat IS NOT NULL FROM app_documents WHERE collection = 'subscriptions'
), ordered AS (
    SELECT *, lag(active) OVER w AS before,
           min(CASE WHEN active THEN updatedat END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS resumed_at
    FROM versions WINDOW w AS (PARTITION BY subscription_id ORDER BY updatedat, _sdc_sequence)
), pauses AS (
    SELECT subscription_id, updatedat AS paused_at, resumed_at, (updatedat AT TIME ZONE 'UTC')::DATE AS first_day,
           (resumed_at AT TIME ZONE 'UTC')::DATE AS end_day
    FROM ordered WHERE NOT active AND before AND resumed_at > updatedat
), days AS (
    SELECT *, unnest(generate_series(first_day::TIMESTAMP, greatest(first_day, end_day - 1)::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM pauses
)
SELECT subscription_id, paused_at, resumed_at, date_trunc('month', day)::DATE AS month,
       (count(*) FILTER (WHERE day < end_day))::INT AS days_paused
FROM days GROUP BY ALL
