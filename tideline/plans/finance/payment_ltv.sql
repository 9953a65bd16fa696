-- Paying customers, same-month retention, lifetime and value per month.
WITH ch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_extracted_at DESC) AS rn
        FROM charges WHERE status = 'succeeded'
    ) WHERE rn = 1
),
lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice ORDER BY _sdc_extracted_at DESC, id ASC) AS rn
        FROM invoice_lines WHERE invoice IS NOT NULL
    ) WHERE rn = 1
),
subs_latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedat DESC, _sdc_sequence DESC) AS rn
        FROM subscription_log
    ) WHERE rn = 1
),
subs AS (
    SELECT * FROM (
        SELECT stripe_id, _id, price, place._id AS place_id, place.description AS place_description,
               row_number() OVER (PARTITION BY stripe_id ORDER BY _id DESC) AS rn
        FROM subs_latest WHERE stripe_id IS NOT NULL
    ) WHERE rn = 1
),
classified AS (
    SELECT c.id AS charge_id, c.created, CAST(c.created AS DATE) AS charge_date, c.customer, c.receipt_email,
           CASE WHEN contains(c.description, 'tit plus') THEN 'box_addon'
                WHEN contains(lower(c.description), 'coupon') THEN 'box_coupon'
                WHEN contains(lower(c.description), 'parrainage') THEN 'box_referral'
                WHEN l.type = 'subscription' OR contains(lower(c.description), 'casier') THEN 'box'
                WHEN l.type IS NULL THEN 'shop'
                ELSE 'other' END AS charge_type,
           c.amount AS amount_cents, c.amount_refunded AS refunded_cents, s.price AS subscription_price,
           s._id AS subscription_id, s.place_id, s.place_description
    FROM ch c
    LEFT JOIN lines l ON l.invoice = c.invoice
    LEFT JOIN subs s ON s.stripe_id = l.subscription
)
,
users AS (
    SELECT email, min(_id) AS user_id FROM (SELECT DISTINCT ON (_id) _id, email FROM app_accounts)
    WHERE email IS NOT NULL GROUP BY email
),
intervals AS (
    SELECT c.charge_id, c.customer, c.charge_date, c.amount_cents,
           lag(c.charge_date) OVER (PARTITION BY c.customer ORDER BY c.created, c.charge_id) AS prev_date,
           u.user_id
    FROM classified c LEFT JOIN users u ON u.email = c.receipt_email
    WHERE c.customer IS NOT NULL
)
, gaps AS (
    SELECT *, date_trunc('month', charge_date) AS month,
           (year(charge_date) * 12 + month(charge_date)) - (year(prev_date) * 12 + month(prev_date)) AS gap_months
    FROM intervals
),
per AS (
    SELECT CAST(month AS DATE) AS month, count(DISTINCT customer) AS customers,
           count(DISTINCT CASE WHEN gap_months <= 1 THEN customer END) AS retained,
           sum(amount_cents) / 100.0 AS revenue
    FROM gaps GROUP BY month
),
rates AS (
    SELECT *, CAST(round(CAST(round(revenue / customers, 9) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS rpc,
           CAST(round(CAST(round(retained / customers, 9) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS retention
    FROM per
)
SELECT month, CAST(customers AS BIGINT) AS customers, CAST(retained AS BIGINT) AS retained, revenue, rpc, retention,
       CAST(round(CAST(round(1 / nullif(1 - retention, 0), 9) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS lifetime,
       rpc * CAST(round(CAST(round(1 / nullif(1 - retention, 0), 9) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS value
FROM rates
