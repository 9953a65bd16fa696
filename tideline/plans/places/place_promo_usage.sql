WITH codes AS (
    SELECT DISTINCT _id AS place_id, trim(code.value) AS promo_code
    FROM (SELECT _id, unnest(promocodes) AS code FROM app_documents WHERE collection = 'places')
    WHERE trim(code.value) <> ''
), items AS (
    SELECT DISTINCT id, invoice, customer, date, "type", subscription, description, amount, quantity, plan, period
    FROM invoice_lines WHERE livemode AND contains(lower(description), 'coupon')
), used AS (
    SELECT string_split(description, ' ')[2] AS promo_code, count(DISTINCT customer) AS customers, sum(amount) AS cents
    FROM items GROUP BY ALL
)
SELECT place_id, promo_code, name AS place_name, coalesce(customers, 0) AS coupon_customers, coalesce(cents, 0) AS coupon_cents
FROM codes LEFT JOIN used USING (promo_code) LEFT JOIN pickup_points ON _id = place_id
