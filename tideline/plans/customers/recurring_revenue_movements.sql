WITH versions AS (
    SELECT DISTINCT _id, updatedat, _sdc_sequence AS seq, 1 AS place, startingat, price, rate, formula FROM subscription_log
    UNION ALL
    SELECT DISTINCT _id, updatedat, _sdc_sequence, 0, startingat, price, rate, NULL
    FROM app_documents WHERE collection = 'subscriptions'
), known AS (
    SELECT _id, updatedat, seq, place, startingat, formula, last_value(price IGNORE NULLS) OVER past AS price,
           last_value(rate IGNORE NULLS) OVER past AS rate
    FROM versions WINDOW past AS (PARTITION BY _id ORDER BY updatedat, seq, place ROWS UNBOUNDED PRECEDING)
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(updatedat)), max(updatedat), INTERVAL 1 MONTH)) AS month FROM versions
), closings AS (
    SELECT month, _id, CASE WHEN startingat IS NULL OR price IS NULL OR price < 0 OR formula <> 'subscription' THEN 0
        ELSE price * CASE rate WHEN 'weekly' THEN 52 WHEN 'biweekly' THEN 26 WHEN 'fourweekly' THEN 13 WHEN 'monthly' THEN 12
                     ELSE 0 END END AS worth
    FROM months JOIN known ON updatedat < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, _id ORDER BY updatedat DESC, seq DESC, place DESC) = 1
), steps AS (
    SELECT month, worth, coalesce(lag(worth) OVER w, 0) AS before,
           coalesce(max(worth) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS best
    FROM closings WINDOW w AS (PARTITION BY _id ORDER BY month)
)
SELECT month::DATE AS month, sum(before) / 1200 AS opening,
       coalesce(sum(worth) FILTER (before = 0 AND best = 0), 0) / 1200 AS new_revenue,
       coalesce(sum(worth) FILTER (before = 0 AND best > 0), 0) / 1200 AS resumed,
       coalesce(sum(worth - before) FILTER (before > 0 AND worth > before), 0) / 1200 AS raised,
       coalesce(sum(before - worth) FILTER (worth > 0 AND worth < before), 0) / 1200 AS lowered,
       coalesce(sum(before) FILTER (worth = 0), 0) / 1200 AS lost,
       sum(worth) / 1200 AS closing, count(*) FILTER (worth > 0) AS subscriptions
FROM steps GROUP BY month
