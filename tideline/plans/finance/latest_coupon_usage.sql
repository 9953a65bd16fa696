SELECT _id AS usage_id, "user"._id AS user_id, "user".email AS email, "user".firstname AS firstname,
       "user".lastname AS lastname, coupon._id AS coupon_id, coupon."type" AS coupon_type, coupon.channel AS coupon_channel,
       coupon.code AS code, coupon.freedelivery AS free_delivery, coupon.message AS message,
       (createdat AT TIME ZONE 'UTC')::DATE AS created_date, updatedat
FROM app_documents WHERE collection = 'coupon_usages'
QUALIFY rank() OVER (PARTITION BY "user"._id ORDER BY (updatedat AT TIME ZONE 'UTC')::DATE DESC) = 1
