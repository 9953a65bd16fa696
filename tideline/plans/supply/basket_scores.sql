-- Weighted product, method and preparation scores per order and sale type.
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
, uniq AS (SELECT DISTINCT * EXCLUDE (rk) FROM newest),
weighted AS (
    SELECT order_id, sale_type, product_name, method, preparation,
           coalesce(CASE WHEN portion_unit = 'piece' THEN portion_quantity *
                            CASE WHEN len(string_split(replace(caliber, '+', ''), '/')) >= 2
                                 THEN (TRY_CAST(string_split(replace(caliber, '+', ''), '/')[1] AS DOUBLE)
                                       + TRY_CAST(string_split(replace(caliber, '+', ''), '/')[2] AS DOUBLE)) / 2
                                 ELSE TRY_CAST(string_split(replace(caliber, '+', ''), '/')[1] AS DOUBLE) END
                         WHEN portion_unit = 'pieceAsDozen' THEN portion_quantity * 1000 / 12
                         ELSE portion_quantity END, 0) AS weight
    FROM uniq
),
scores AS (
    SELECT lower(trim(product)) AS key, type, score FROM quality_scores
),
dims AS (
    SELECT w.order_id, w.sale_type, 'product' AS dim, w.weight, s.score
    FROM weighted w LEFT JOIN scores s ON s.key = lower(trim(w.product_name)) AND contains(s.type, 'Nageoire')
    UNION ALL
    SELECT w.order_id, w.sale_type, 'method', w.weight, s.score
    FROM weighted w LEFT JOIN scores s ON s.key = lower(trim(w.method)) AND contains(s.type, 'Hameçon')
    UNION ALL
    SELECT w.order_id, w.sale_type, 'preparation', w.weight, s.score
    FROM weighted w LEFT JOIN scores s ON s.key = lower(trim(w.preparation)) AND contains(s.type, 'Lame')
),
per AS (
    SELECT order_id, sale_type,
           CAST(round(CAST(round(sum(CASE WHEN dim = 'product' THEN weight * score END)
                 / nullif(sum(CASE WHEN dim = 'product' THEN weight END), 0), 9) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS product_score,
           CAST(round(CAST(round(sum(CASE WHEN dim = 'method' THEN weight * score END)
                 / nullif(sum(CASE WHEN dim = 'method' THEN weight END), 0), 9) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS method_score,
           CAST(round(CAST(round(sum(CASE WHEN dim = 'preparation' THEN weight * score END)
                 / nullif(sum(CASE WHEN dim = 'preparation' THEN weight END), 0), 9) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS preparation_score
    FROM dims GROUP BY order_id, sale_type
)
SELECT *, product_score + method_score + preparation_score AS total_score FROM per
