-- One row per order line of the newest versions with basket type of box lines.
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
    SELECT order_id, line_pos, updatedat, line_name,
           CASE WHEN starts_with(line_name, 'Casier') THEN split_part(line_name, ',', 1) END AS basket_type,
           line_price AS unit_price, line_count, place_id, place_name, shipping_date
    FROM newest
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, line_pos
        ORDER BY updatedat DESC, line_name DESC NULLS LAST, basket_type DESC NULLS LAST, unit_price DESC NULLS LAST,
                 line_count DESC NULLS LAST, place_id DESC NULLS LAST, place_name DESC NULLS LAST,
                 shipping_date DESC NULLS LAST) AS rn
    FROM lines
)
SELECT order_id, CAST(line_pos AS INTEGER) AS line_pos, line_name, basket_type, CAST(unit_price AS BIGINT) AS unit_price,
       CAST(line_count AS BIGINT) AS line_count, place_id, place_name, shipping_date
FROM ranked WHERE rn = 1
