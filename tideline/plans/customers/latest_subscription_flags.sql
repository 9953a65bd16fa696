-- Distinct formulas and start dates on each user's last received day.
WITH rows AS (
    SELECT "user"._id AS user_id, formula, startingat, CAST(_sdc_received_at AS DATE) AS received_day
    FROM subscription_log WHERE "user"._id IS NOT NULL
),
last AS (
    SELECT user_id, max(received_day) AS last_day FROM rows GROUP BY user_id
)
SELECT DISTINCT r.user_id, l.last_day, r.formula, r.startingat, r.startingat IS NOT NULL AS active
FROM rows r JOIN last l ON l.user_id = r.user_id AND l.last_day = r.received_day
