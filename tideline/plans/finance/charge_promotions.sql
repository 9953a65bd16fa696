-- Succeeded charge rows with their invoice's items other than add-ons.
WITH
live AS (
    SELECT DISTINCT id, invoice, customer, CAST("date" AS DATE) AS "day", type, subscription, description, amount,
           quantity, plan.id AS plan_id, plan.amount AS plan_amount, period.start AS period_start,
           period."end" AS period_end
    FROM invoice_lines WHERE livemode
),
coupons AS (
    SELECT * FROM live WHERE contains(lower(description), 'coupon')
)
SELECT DISTINCT ch.id AS charge_id, ch.created, ch._sdc_extracted_at AS extracted_at, ch.customer,
       ch.description AS charge_description, ch.amount AS amount_cents, i.id AS item_id,
       i.description AS item_description, i.amount AS item_cents
FROM charges ch
LEFT JOIN (SELECT * FROM live WHERE NOT contains(description, 'tit plus')) i ON i.invoice = ch.invoice
WHERE ch.status = 'succeeded'
