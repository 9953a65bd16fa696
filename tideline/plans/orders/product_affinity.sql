WITH lines AS (
    SELECT _id AS order_id, updatedat, payment.status AS status, unnest(offerings).value AS line,
           channel AS order_channel FROM sale_docs
), items AS (
    SELECT order_id, updatedat, status, unnest(line.items).value.product._id AS product_id,
           CASE WHEN order_channel = 'shop' THEN 'shop'
                WHEN order_channel = 'combo' AND line.channel = 'combo' THEN 'box'
                WHEN order_channel = 'combo' AND line.channel = 'shop' THEN 'addon' END AS sale_type
    FROM lines
), newest AS (
    SELECT * FROM items QUALIFY updatedat = max(updatedat) OVER (PARTITION BY order_id, sale_type)
), held AS (
    SELECT DISTINCT order_id, product_id FROM newest WHERE product_id IS NOT NULL AND (status IS NULL OR status = 'paid')
), single AS (
    SELECT product_id, count(*) AS orders FROM held GROUP BY ALL
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
