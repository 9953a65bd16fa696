-- Live-mode invoice rows, dated, re-extractions collapsed.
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
SELECT * FROM live
