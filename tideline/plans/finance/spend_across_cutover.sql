-- Spend per e-mail: charges up to 2022-06-30 plus order item costs after it.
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
           d."user".email AS email,
           d.createdat,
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
, latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_extracted_at DESC) AS rn FROM charges)
    WHERE rn = 1
),
uniq AS (SELECT DISTINCT * EXCLUDE (rk) FROM newest),
parts AS (
    SELECT receipt_email AS email, amount AS charge_cents, CAST(NULL AS BIGINT) AS item_cents
    FROM latest WHERE created <= TIMESTAMPTZ '2022-06-30 00:00:00+00'
    UNION ALL
    SELECT email, NULL, cost_ttc FROM uniq WHERE createdat > TIMESTAMPTZ '2022-06-30 00:00:00+00'
)
SELECT email, CAST(coalesce(sum(charge_cents), 0) AS BIGINT) AS charge_cents,
       CAST(coalesce(sum(item_cents), 0) AS BIGINT) AS item_cents,
       CAST(coalesce(sum(charge_cents), 0) + coalesce(sum(item_cents), 0) AS BIGINT) AS spend_cents
FROM parts GROUP BY email
