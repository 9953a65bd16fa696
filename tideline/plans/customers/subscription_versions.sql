-- Every subscription version with status and age at 2025-01-01.
WITH v AS (
    SELECT DISTINCT ON (_id, _sdc_sequence) * FROM subscription_log
)
SELECT _id AS subscription_id, _sdc_sequence AS sequence, stripe_id, "user"._id AS user_id, "user".email AS email,
       formula, rate, price, quantity,
       CASE WHEN startingat IS NULL THEN 'Cancelled' ELSE 'Active' END AS status,
       CAST(startingat AS DATE) AS start_date,
       CAST(DATE '2025-01-01' - CAST(startingat AS DATE) AS INTEGER) AS age_days,
       CAST((2025 * 12 + 1) - (year(CAST(startingat AS DATE)) * 12 + month(CAST(startingat AS DATE))) AS INTEGER) AS age_months,
       CAST(2025 - year(CAST(startingat AS DATE)) AS INTEGER) AS age_years,
       place._id AS place_id, allergies.oysters AS allergy_oysters, allergies.crustaceans AS allergy_crustaceans,
       upcoming.shippingat AS next_shippingat
FROM v
