-- Every order version with its coupon fields and a with/without-coupon label.
SELECT DISTINCT _id AS order_id, updatedat, "user"._id AS user_id, channel,
       CAST(delivery.shippingat AS DATE) AS shipping_date,
       payment.coupon._id AS coupon_id, payment.coupon.code AS coupon_code, payment.coupon.type AS coupon_type,
       payment.coupon.channel AS coupon_channel, payment.coupon.discountpercentage AS discount_percentage,
       payment.coupon.discountprice.ttc AS discount_cents,
       CASE WHEN payment.coupon._id IS NOT NULL THEN 'with coupon' ELSE 'without coupon' END AS coupon_label
FROM sale_docs
