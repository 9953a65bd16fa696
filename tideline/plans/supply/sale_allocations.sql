-- Newest order items joined to the stock lots their offer allocates.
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
           i.item.value.meta.caliber AS caliber
    FROM docs d,
         (SELECT unnest(d.offerings) AS line, generate_subscripts(d.offerings, 1) AS pos) l,
         (SELECT unnest(l.line.value.items) AS item, generate_subscripts(l.line.value.items, 1) AS ipos) i
),
newest AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY order_id, sale_type ORDER BY updatedat DESC) AS rk FROM items
    ) WHERE rk = 1
)
, lines AS (
    SELECT n.*, l.line.value._id AS offering_id
    FROM newest n
    JOIN (SELECT DISTINCT d._id AS order_id, d.updatedat, u.pos, u.line
          FROM docs d, (SELECT unnest(d.offerings) AS line, generate_subscripts(d.offerings, 1) AS pos) u) l
      ON l.order_id = n.order_id AND l.updatedat = n.updatedat AND l.pos = n.line_pos
),
allocations AS (
    SELECT o._id AS offering_id, it.value.product._id AS product_id, al.value.stock._id AS stock_id,
           al.value.cost.unit AS cost_unit
    FROM offering_docs o, (SELECT unnest(o.items) AS it) i, (SELECT unnest(i.it.value.allocations) AS al) a
)
SELECT DISTINCT l.order_id, CAST(l.line_pos AS INTEGER) AS line_pos, CAST(l.item_pos AS INTEGER) AS item_pos,
       l.sale_type, l.offering_id, l.product_id, a.stock_id, a.cost_unit, l.shipping_date,
       CAST(CASE WHEN l.sale_type = 'box' THEN l.sub_price ELSE l.line_price * l.line_count END AS BIGINT) AS price_cents
FROM lines l
LEFT JOIN allocations a ON a.offering_id = l.offering_id AND a.product_id = l.product_id
