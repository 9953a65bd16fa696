-- Coupon customers and amounts per day.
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
, per_coupon AS (
    SELECT "day", description, count(DISTINCT customer) AS customers, sum(amount) AS cents
    FROM coupons GROUP BY "day", description
)
SELECT "day", CAST(sum(customers) AS BIGINT) AS coupon_customers, CAST(sum(cents) AS BIGINT) AS coupon_cents
FROM per_coupon GROUP BY "day"
