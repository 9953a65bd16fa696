-- First coupon source, distinct descriptions, amount and latest code per payment customer.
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
, coded AS (
    SELECT *, string_split(description, ' ')[2] AS code FROM coupons WHERE customer IS NOT NULL
),
sourced AS (
    SELECT *, CASE WHEN contains(code, '@') THEN 'referral' WHEN starts_with(code, 'CADEAU-') THEN 'gift_card' END AS source
    FROM coded
),
firsts AS (
    SELECT customer, source AS first_source FROM (
        SELECT customer, source, row_number() OVER (PARTITION BY customer ORDER BY "day", id, description, amount) AS rn
        FROM sourced) WHERE rn = 1
),
lasts AS (
    SELECT customer, code AS last_code FROM (
        SELECT customer, code,
               row_number() OVER (PARTITION BY customer ORDER BY "day" DESC, id DESC, description DESC, amount DESC) AS rn
        FROM sourced) WHERE rn = 1
)
SELECT s.customer, f.first_source, CAST(count(DISTINCT s.description) AS BIGINT) AS descriptions,
       CAST(sum(s.amount) AS BIGINT) AS coupon_cents, l.last_code
FROM sourced s JOIN firsts f USING (customer) JOIN lasts l USING (customer)
GROUP BY s.customer, f.first_source, l.last_code
