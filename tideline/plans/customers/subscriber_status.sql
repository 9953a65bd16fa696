-- Users labelled subscriber, former or lead from their highest-sequence subscription rows.
WITH latest AS (
    SELECT * FROM (
        SELECT "user"._id AS user_id, formula, startingat,
               rank() OVER (PARTITION BY "user"._id ORDER BY _sdc_sequence DESC) AS rk
        FROM subscription_log WHERE "user"._id IS NOT NULL
    ) WHERE rk = 1
),
per_user AS (
    SELECT user_id,
           bool_or(formula = 'subscription' AND startingat IS NOT NULL) AS active,
           bool_or(formula = 'subscription') AS any_sub,
           min(formula) AS latest_formula
    FROM latest GROUP BY user_id
)
SELECT u._id AS user_id,
       CASE WHEN p.active THEN 'subscriber' WHEN p.any_sub THEN 'former' ELSE 'lead' END AS status,
       p.latest_formula
FROM (SELECT DISTINCT _id FROM app_accounts) u
LEFT JOIN per_user p ON p.user_id = u._id
