-- Orders and days from creation to shipping per shipping month and channel, newest version of each order.
WITH ranked AS (
    SELECT _id AS order_id, channel, createdat, delivery.shippingat AS shippingat,
           row_number() OVER (PARTITION BY _id ORDER BY updatedat DESC, delivery.shippingat DESC NULLS LAST,
                              createdat DESC NULLS LAST, channel DESC NULLS LAST) AS rn
    FROM sale_docs
),
rows AS (
    SELECT order_id, channel, CAST(date_trunc('month', CAST(shippingat AS DATE)) AS DATE) AS month,
           CAST(CAST(shippingat AS DATE) - CAST(createdat AS DATE) AS INTEGER) AS lead_days
    FROM ranked WHERE rn = 1 AND shippingat IS NOT NULL
)
SELECT month, channel, CAST(count(*) AS BIGINT) AS orders, avg(lead_days) AS mean_lead_days,
       max(lead_days) AS max_lead_days, CAST(count(*) FILTER (WHERE lead_days <= 7) AS BIGINT) AS shipped_within_week
FROM rows GROUP BY month, channel
