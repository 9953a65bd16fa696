-- Succeeded charges classified with subscription price, add-on and shop amounts.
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
SELECT charge_id, charge_date, customer, receipt_email, charge_type, amount_cents, refunded_cents, subscription_price,
       CAST(CASE WHEN charge_type = 'box_addon' THEN amount_cents - subscription_price ELSE 0 END AS BIGINT) AS addon_cents,
       CAST(CASE WHEN charge_type = 'shop' THEN amount_cents ELSE 0 END AS BIGINT) AS shop_cents,
       subscription_id, place_id
FROM classified
