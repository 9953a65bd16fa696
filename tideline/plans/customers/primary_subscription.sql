-- Primary box subscription per user at 2025-01-01, with active count and next dates.
WITH newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY _sdc_sequence DESC) AS rn FROM subscription_log
    ) WHERE rn = 1 AND "user"._id IS NOT NULL
),
boxes AS (
    SELECT "user"._id AS user_id, _id, startingat IS NOT NULL AS active,
           row_number() OVER (PARTITION BY "user"._id
                              ORDER BY (startingat IS NOT NULL) DESC, _sdc_sequence DESC, _id DESC) AS pick
    FROM newest WHERE formula = 'subscription'
),
dates AS (
    SELECT "user"._id AS user_id, min(startingat) AS first_start,
           min(CASE WHEN CAST(timezone('Europe/Paris', upcoming.shippingat) AS DATE) >= DATE '2024-12-31'
                    THEN CAST(timezone('Europe/Paris', upcoming.shippingat) AS DATE) END) AS next_preparation,
           min(CASE WHEN CAST(timezone('Europe/Paris', upcoming.deliveryat) AS DATE) >= DATE '2025-01-01'
                    THEN CAST(timezone('Europe/Paris', upcoming.deliveryat) AS DATE) END) AS next_delivery
    FROM newest GROUP BY "user"._id
)
SELECT d.user_id, b._id AS primary_id, b.active AS primary_active,
       CAST((SELECT count(*) FROM boxes c WHERE c.user_id = d.user_id AND c.active) AS BIGINT) AS active_count,
       d.first_start, d.next_preparation, d.next_delivery
FROM dates d
LEFT JOIN boxes b ON b.user_id = d.user_id AND b.pick = 1
