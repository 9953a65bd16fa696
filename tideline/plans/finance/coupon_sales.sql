-- Allocated sales matched to coupon items of the same payment customer and day.
WITH docs AS (
    SELECT DISTINCT * FROM sale_docs
),
items AS (
    SELECT d._id AS order_id,
           d.updatedat,
           d.channel,
           l.pos AS line_pos,
           i.ipos AS item_pos,
           CASE WHEN d.channel = 'shop' THEN 'shop'
                WHEN d.channel = 'combo' AND l.line.value.channel = 'combo' THEN 'box'
                WHEN d.channel = 'combo' AND l.line.value.channel = 'shop' THEN 'addon'
           END AS sale_type,
           d."user"._id AS user_id,
           d.delivery.place._id AS place_id,
           d.delivery.place.name AS place_name,
           d.delivery.place.description AS place_description,
           CAST(d.delivery.shippingat AS DATE) AS shipping_date,
           d.payment.status AS status,
           d.payment.stripe.customerid AS customer,
           d.payment.price.ttc AS total,
           d.payment.margin AS margin,
           d.payment.margin__fl AS margin_fl,
           d.subscription.price AS sub_price,
           d.subscription.rate AS rate,
           d.subscription.ref.nth AS box_nth,
           l.line.value.name AS line_name,
           l.line.value.count AS line_count,
           l.line.value.refundedcount AS refunded_count,
           l.line.value.price.ttc AS line_price,
           i.item.value.product._id AS product_id,
           i.item.value.product.name AS product_name,
           i.item.value.cost.ttc AS cost_ttc,
           i.item.value.portion.unit AS portion_unit,
           i.item.value.portion.quantity AS portion_quantity,
           i.item.value.meta.method AS method,
           i.item.value.meta.caliber AS caliber,
           i.item.value.meta.display.type AS preparation,
           i.item.value.meta.display.packaging AS packaging,
           i.item.value.supplier.harbor.name AS harbor
    FROM docs d,
         (SELECT unnest(d.offerings) AS line, generate_subscripts(d.offerings, 1) AS pos) l,
         (SELECT unnest(l.line.value.items) AS item, generate_subscripts(l.line.value.items, 1) AS ipos) i
),
newest AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY order_id, sale_type ORDER BY updatedat DESC) AS rk FROM items
    ) WHERE rk = 1
)
,
kept AS (
    SELECT * FROM newest WHERE sale_type IS NOT NULL AND (status IS NULL OR status = 'paid')
)
,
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
           max(sub_price) AS sub_price, max(total) AS total, max(margin) AS margin, max(margin_fl) AS margin_fl,
           max(place_id) AS place_id, max(box_nth) AS box_nth, max(rate) AS rate, max(customer) AS customer
    FROM kept
    GROUP BY order_id, sale_type
),
alloc AS (
    SELECT t.*,
           CASE t.sale_type
                WHEN 'shop' THEN s.amount
                WHEN 'box' THEN CASE WHEN a.order_id IS NOT NULL THEN t.sub_price ELSE t.total END
                WHEN 'addon' THEN t.total - t.sub_price
           END AS amount_cents
    FROM types t
    LEFT JOIN shop s ON s.order_id = t.order_id AND t.sale_type = 'shop'
    LEFT JOIN with_addon a ON a.order_id = t.order_id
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
SELECT DISTINCT a.order_id, a.sale_type, a.customer, a.shipping_date + 1 AS sale_date,
       CAST(a.amount_cents AS BIGINT) AS amount_cents, c.id AS coupon_id, c.description AS coupon_description,
       c.amount AS coupon_cents
FROM alloc a JOIN coupons c ON c.customer = a.customer AND c."day" = a.shipping_date + 1
