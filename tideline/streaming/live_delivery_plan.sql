WITH versions AS (
    SELECT _id, updatedat, (delivery.shippingat AT TIME ZONE 'UTC')::DATE AS shipping_date, delivery.place._id AS place_id,
           coalesce(payment.status, 'paid') = 'paid' AND channel = 'combo' AS box,
           coalesce(payment.status, 'paid') = 'paid' AND channel = 'shop' AS shop
    FROM sale_docs
), newest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedat DESC, shipping_date DESC NULLS LAST,
                               place_id DESC NULLS LAST, box DESC, shop DESC) = 1
)
SELECT shipping_date, place_id, count(*) FILTER (WHERE box) AS box_orders, count(*) FILTER (WHERE shop) AS shop_orders
FROM newest WHERE box OR shop
GROUP BY ALL
