WITH cards AS (
    SELECT DISTINCT _id, _sdc_sequence, createdat, updatedat, coupon, payment FROM app_documents WHERE collection = 'gift_cards'
)
SELECT _id AS card_id, updatedat, (createdat AT TIME ZONE 'UTC')::DATE AS created_date, coupon._id AS coupon_id,
       coupon."type" AS coupon_type, coupon.code AS code, coupon.discountpercentage AS discount_percentage,
       coupon.combodiscountedcount AS combo_discounted_count, coupon.freedelivery AS free_delivery,
       payment.price.ttc AS face_cents, payment.paidprice AS paid_cents
FROM cards
QUALIFY rank() OVER (PARTITION BY _id ORDER BY (updatedat AT TIME ZONE 'UTC')::DATE DESC) = 1
