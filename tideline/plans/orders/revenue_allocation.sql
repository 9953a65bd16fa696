-- Paid orders' revenue per (order, sale type): shop lines at price x count,
-- the box at the subscription price when an add-on exists (else the order
-- total), the add-on at the order total minus the subscription price.
WITH docs AS (
    SELECT DISTINCT * FROM sale_docs
),
items AS (
    SELECT d._id AS order_id,
           d.updatedat,
           l.pos AS line_pos,
           CASE WHEN d.channel = 'shop' THEN 'shop'
                WHEN d.channel = 'combo' AND l.line.value.channel = 'combo' THEN 'box'
                WHEN d.channel = 'combo' AND l.line.value.channel = 'shop' THEN 'addon'
           END AS sale_type,
           d."user"._id AS user_id,
           CAST(d.delivery.shippingat AS DATE) AS shipping_date,
           d.payment.status AS status,
           d.payment.price.ttc AS total,
           d.subscription.price AS sub_price,
           l.line.value.count AS line_count,
           l.line.value.price.ttc AS line_price
    FROM docs d,
         (SELECT unnest(d.offerings) AS line, generate_subscripts(d.offerings, 1) AS pos) l,
         (SELECT unnest(l.line.value.items) AS item) i
),
newest AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY order_id, sale_type ORDER BY updatedat DESC) AS rk FROM items
    ) WHERE rk = 1
),
kept AS (
    SELECT * FROM newest
    WHERE sale_type IS NOT NULL AND (status IS NULL OR status = 'paid')
),
with_addon AS (
    SELECT DISTINCT order_id FROM kept WHERE sale_type = 'addon'
),
shop AS (
    SELECT order_id, sum(line_price * line_count) AS amount
    FROM (SELECT DISTINCT order_id, line_pos, line_price, line_count FROM kept WHERE sale_type = 'shop')
    GROUP BY order_id
),
types AS (
    SELECT order_id, sale_type, max(user_id) AS user_id, max(shipping_date) AS shipping_date,
           max(sub_price) AS sub_price, max(total) AS total
    FROM kept
    GROUP BY order_id, sale_type
),
amounts AS (
    SELECT t.order_id, t.sale_type, t.user_id, t.shipping_date,
           CASE t.sale_type
                WHEN 'shop' THEN s.amount
                WHEN 'box' THEN CASE WHEN a.order_id IS NOT NULL THEN t.sub_price ELSE t.total END
                WHEN 'addon' THEN t.total - t.sub_price
           END AS amount_cents
    FROM types t
    LEFT JOIN shop s ON s.order_id = t.order_id AND t.sale_type = 'shop'
    LEFT JOIN with_addon a ON a.order_id = t.order_id
)
SELECT order_id, sale_type, user_id, shipping_date,
       CAST(amount_cents AS BIGINT) AS amount_cents,
       CAST(coalesce(sum(amount_cents) OVER (PARTITION BY order_id), 0) AS BIGINT) AS order_total
FROM amounts
