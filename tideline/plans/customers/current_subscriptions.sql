-- Newest version of each subscription with next dates on the Paris calendar.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY _sdc_sequence DESC) AS rn FROM subscription_log
)
SELECT _id AS subscription_id, stripe_id, "user"._id AS user_id, formula, rate, price, quantity, startingat,
       place._id AS place_id,
       CAST(timezone('Europe/Paris', upcoming.shippingat) AS DATE) AS next_shipping_date,
       CAST(timezone('Europe/Paris', upcoming.deliveryat) AS DATE) AS next_delivery_date
FROM ranked WHERE rn = 1
