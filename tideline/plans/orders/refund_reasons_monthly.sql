-- Refunded item pairs, returned items and amounts per refund month and reason.
-- Only the newest version of each order counts.
WITH docs AS (
    SELECT DISTINCT _id, updatedat, payment, offerings FROM sale_docs
    QUALIFY rank() OVER (PARTITION BY _id ORDER BY updatedat DESC) = 1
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
),
pairs AS (
    SELECT order_id, updatedat,
       r.value.nth AS refund_nth, r.value.date AS refund_date, r.value.price.ttc AS refund_cents,
       line_name, it.value.paymentrefundnth AS item_refund_nth, it.value.reason AS reason,
       it.value.returnedcount AS returned_count, it.value.price.ttc AS item_cents, it.value.price.ht AS item_net_cents,
       r.value.nth = it.value.paymentrefundnth AS numbers_match
FROM items
),
matched AS (SELECT *, coalesce(numbers_match, FALSE) AS m, CAST(date_trunc('month', refund_date) AS DATE) AS month FROM pairs)
SELECT month, reason, CAST(count(*) AS BIGINT) AS pairs, CAST(count(*) FILTER (WHERE m) AS BIGINT) AS matched_pairs,
       CAST(coalesce(sum(CASE WHEN m THEN returned_count END), 0) AS BIGINT) AS returned_items,
       CAST(coalesce(sum(CASE WHEN m THEN item_cents END), 0) AS BIGINT) AS item_cents,
       CAST(coalesce(sum(CASE WHEN m THEN item_net_cents END), 0) AS BIGINT) AS item_net_cents
FROM matched GROUP BY month, reason
