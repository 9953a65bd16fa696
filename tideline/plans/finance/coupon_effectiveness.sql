-- Orders, customers and discount per coupon code, with customers it brought and their 90-day repeats.
WITH ranked AS (
    SELECT _id AS order_id, updatedat, createdat, "user"._id AS user_id, payment.status AS status,
           payment.coupon.code AS coupon_code, payment.coupon.discountprice.ttc AS discount_cents,
           row_number() OVER (PARTITION BY _id ORDER BY updatedat DESC, createdat DESC NULLS LAST,
                              payment.coupon.code DESC NULLS LAST, payment.coupon.discountprice.ttc DESC NULLS LAST,
                              "user"._id DESC NULLS LAST, payment.status DESC NULLS LAST) AS rn
    FROM sale_docs
),
orders AS (
    SELECT * FROM ranked WHERE rn = 1 AND (status IS NULL OR status = 'paid')
),
firsts AS (
    SELECT * FROM (
        SELECT user_id, order_id AS first_order, createdat AS first_at, coupon_code AS first_code,
               row_number() OVER (PARTITION BY user_id ORDER BY createdat NULLS LAST, order_id) AS rn
        FROM orders WHERE user_id IS NOT NULL
    ) WHERE rn = 1 AND first_code IS NOT NULL
),
acquired AS (
    SELECT f.first_code AS coupon_code, count(*) AS acquired_customers,
           count(*) FILTER (WHERE EXISTS (
               SELECT 1 FROM orders o WHERE o.user_id = f.user_id AND o.order_id <> f.first_order
                 AND o.createdat >= f.first_at AND o.createdat <= f.first_at + INTERVAL 90 DAY)) AS repeat_customers
    FROM firsts f GROUP BY f.first_code
),
used AS (
    SELECT coupon_code, count(*) AS orders, count(DISTINCT user_id) AS customers,
           coalesce(sum(discount_cents), 0) AS discount_cents
    FROM orders WHERE coupon_code IS NOT NULL GROUP BY coupon_code
)
SELECT u.coupon_code, CAST(u.orders AS BIGINT) AS orders, CAST(u.customers AS BIGINT) AS customers,
       CAST(u.discount_cents AS BIGINT) AS discount_cents,
       CAST(coalesce(a.acquired_customers, 0) AS BIGINT) AS acquired_customers,
       CAST(coalesce(a.repeat_customers, 0) AS BIGINT) AS repeat_customers,
       a.repeat_customers / a.acquired_customers AS repeat_rate
FROM used u LEFT JOIN acquired a USING (coupon_code)
