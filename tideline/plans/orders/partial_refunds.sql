-- Each payment refund of an order version paired with each refunded item of its lines.
WITH docs AS (
    SELECT DISTINCT * FROM sale_docs
),
refunds AS (
    SELECT d._id AS order_id, d.updatedat, unnest(d.payment.refunds) AS r, d.offerings
    FROM docs d
),
lines AS (
    SELECT order_id, updatedat, r, unnest(offerings) AS line FROM refunds
),
items AS (
    SELECT order_id, updatedat, r, line.value.name AS line_name, unnest(line.value.refundeditems) AS it FROM lines
)
SELECT DISTINCT order_id, updatedat,
       r.value.nth AS refund_nth, r.value.date AS refund_date, r.value.price.ttc AS refund_cents,
       line_name, it.value.paymentrefundnth AS item_refund_nth, it.value.reason AS reason,
       it.value.returnedcount AS returned_count, it.value.price.ttc AS item_cents, it.value.price.ht AS item_net_cents,
       r.value.nth = it.value.paymentrefundnth AS numbers_match
FROM items
