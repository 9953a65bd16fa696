-- Absolute coupon total and charge refunds per coupon day.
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
,
live AS (
    SELECT DISTINCT id, invoice, customer, CAST("date" AS DATE) AS "day", type, subscription, description, amount,
           quantity, plan.id AS plan_id, plan.amount AS plan_amount, period.start AS period_start,
           period."end" AS period_end
    FROM invoice_lines WHERE livemode
),
coupons AS (
    SELECT * FROM live WHERE contains(lower(description), 'coupon')
)
, per_day AS (SELECT "day", abs(sum(amount)) AS coupon_cents FROM coupons GROUP BY "day"),
refunds AS (SELECT charge_date, sum(refunded_cents) AS refunds FROM components GROUP BY charge_date)
SELECT p."day", CAST(p.coupon_cents AS BIGINT) AS coupon_cents, CAST(coalesce(r.refunds, 0) AS BIGINT) AS refund_cents
FROM per_day p LEFT JOIN refunds r ON r.charge_date = p."day"
