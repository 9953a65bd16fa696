-- Spend, refunds, payment dates, recency, tenure and churn per payment customer, e-mail and place at 2025-01-01.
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
comps AS (
    SELECT charge_id, 'box' AS component, charge_date, created, customer, receipt_email,
           subscription_price AS amount_cents, refunded_cents, subscription_id, place_id, place_description
    FROM classified WHERE charge_type = 'box_addon'
    UNION ALL
    SELECT charge_id, 'addon', charge_date, created, customer, receipt_email,
           amount_cents - subscription_price, 0, subscription_id, place_id, place_description
    FROM classified WHERE charge_type = 'box_addon'
    UNION ALL
    SELECT charge_id, charge_type, charge_date, created, customer, receipt_email, amount_cents, refunded_cents,
           subscription_id, place_id, place_description
    FROM classified WHERE charge_type <> 'box_addon'
),
regions AS (
    SELECT code_postal, coalesce(min(nom_region), min(nom_commune)) AS region FROM postcode_areas GROUP BY code_postal
),
components AS (
    SELECT c.*, right(c.place_description, 5) AS postcode, r.region,
           trim(string_split(c.place_description, ',')[2]) AS city
    FROM comps c LEFT JOIN regions r ON r.code_postal = right(c.place_description, 5)
)
, users AS (
    SELECT email, min(_id) AS user_id FROM (SELECT DISTINCT ON (_id) _id, email FROM app_accounts)
    WHERE email IS NOT NULL GROUP BY email
),
per AS (
    SELECT customer, receipt_email, place_id,
           coalesce(sum(amount_cents), 0) AS total,
           coalesce(sum(CASE WHEN component IN ('box', 'box_coupon', 'box_referral') THEN amount_cents END), 0) AS box,
           coalesce(sum(CASE WHEN component = 'addon' THEN amount_cents END), 0) AS addon,
           coalesce(sum(CASE WHEN component = 'shop' THEN amount_cents END), 0) AS shop,
           coalesce(sum(refunded_cents), 0) AS refunds,
           min(charge_date) AS first_payment, max(charge_date) AS last_payment,
           count(DISTINCT subscription_id) AS subscriptions,
           avg(CASE WHEN component = 'shop' THEN amount_cents END) AS mean_shop
    FROM components GROUP BY customer, receipt_email, place_id
)
SELECT p.customer, p.receipt_email, p.place_id, u.user_id,
       CAST(p.total AS BIGINT) AS total, CAST(p.box AS BIGINT) AS box, CAST(p.addon AS BIGINT) AS addon,
       CAST(p.shop AS BIGINT) AS shop, CAST(p.refunds AS BIGINT) AS refunds, p.first_payment, p.last_payment,
       CAST(DATE '2025-01-01' - p.last_payment AS INTEGER) AS recency,
       CAST(DATE '2025-01-01' - p.first_payment AS INTEGER) AS tenure,
       CAST(p.subscriptions AS BIGINT) AS subscriptions, p.mean_shop,
       DATE '2025-01-01' - p.last_payment > 90 AS churned
FROM per p LEFT JOIN users u ON u.email = p.receipt_email
