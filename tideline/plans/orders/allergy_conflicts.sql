WITH orders AS (
    SELECT * FROM sale_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedat DESC) = 1
), lines AS (
    SELECT _id, subscription._id AS subscription_id, delivery, "user"._id AS user_id, unnest(offerings).value AS line
    FROM orders WHERE channel = 'combo' AND (payment.status IS NULL OR payment.status = 'paid')
), products AS (
    SELECT * EXCLUDE line, unnest(line.items).value.product AS product FROM lines WHERE line.channel = 'combo'
), subscribers AS (
    SELECT _id, allergies FROM subscription_log QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _sdc_sequence DESC) = 1
), allergic AS (
    SELECT _id, 'oysters' AS allergy, 'oyster' AS kind FROM subscribers WHERE allergies.oysters
    UNION ALL SELECT _id, 'shells', 'shellfish' FROM subscribers WHERE allergies.shells
    UNION ALL SELECT _id, 'crustaceans', 'crustacean' FROM subscribers WHERE allergies.crustaceans
    UNION ALL SELECT _id, 'fishes', 'fish' FROM subscribers WHERE allergies.fishes
)
SELECT DISTINCT p._id AS order_id, allergy, product._id AS product_id,
       (delivery.shippingat AT TIME ZONE 'UTC')::DATE AS shipping_date, delivery.place._id AS place_id, user_id
FROM products p JOIN allergic a ON a._id = subscription_id AND lower(trim(product."type")) = kind
