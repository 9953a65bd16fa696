WITH lines AS (
    SELECT _id, updatedat, channel, delivery.shippingat AS shippingat, subscription.ref.status AS choice,
           unnest(offerings).value AS line FROM sale_docs
), kept AS (
    SELECT * FROM lines WHERE channel = 'combo' AND len(line.items) > 0
    QUALIFY updatedat = max(updatedat) OVER (PARTITION BY _id, line.channel = 'combo', line.channel = 'shop')
), orders AS (
    SELECT DISTINCT _id, shippingat, choice, choice IN ('chosen/pre', 'chosen/self', 'forced/self') AS own FROM kept
)
SELECT shippingat, count(DISTINCT _id) AS total, count(DISTINCT _id) FILTER (WHERE own) AS chosen,
       count(DISTINCT _id) FILTER (WHERE NOT own) AS "other"
FROM orders GROUP BY shippingat
