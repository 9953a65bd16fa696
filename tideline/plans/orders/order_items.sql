-- Order items of the newest version per (order, sale type); exact repeated
-- documents count once.
WITH docs AS (
    SELECT DISTINCT * FROM sale_docs
),
items AS (
    SELECT d._id AS order_id,
           d.updatedat,
           l.pos AS line_pos,
           i.ipos AS item_pos,
           CASE WHEN d.channel = 'shop' THEN 'shop'
                WHEN d.channel = 'combo' AND l.line.value.channel = 'combo' THEN 'box'
                WHEN d.channel = 'combo' AND l.line.value.channel = 'shop' THEN 'addon'
           END AS sale_type,
           d."user"._id AS user_id,
           d.delivery.place._id AS place_id,
           CAST(d.delivery.shippingat AS DATE) AS shipping_date,
           l.line.value.name AS line_name,
           l.line.value.count AS line_count,
           l.line.value.price.ttc AS line_price,
           i.item.value.product._id AS product_id,
           trim(right(d.delivery.place.description, 6)) AS postcode
    FROM docs d,
         (SELECT unnest(d.offerings) AS line, generate_subscripts(d.offerings, 1) AS pos) l,
         (SELECT unnest(l.line.value.items) AS item, generate_subscripts(l.line.value.items, 1) AS ipos) i
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY order_id, sale_type ORDER BY updatedat DESC) AS rk
    FROM items
)
SELECT order_id,
       updatedat,
       CAST(line_pos AS INTEGER) AS line_pos,
       CAST(item_pos AS INTEGER) AS item_pos,
       sale_type,
       user_id,
       place_id,
       shipping_date,
       CAST(date_trunc('week', shipping_date) AS DATE) AS week_start,
       line_name,
       CAST(line_count AS BIGINT) AS line_count,
       CAST(line_price AS BIGINT) AS line_price,
       product_id,
       postcode
FROM ranked
WHERE rk = 1
