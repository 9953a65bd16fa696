-- One row per user and distinct referred user, with phones in international form.
WITH users AS (
    SELECT DISTINCT ON (_id) * FROM app_accounts
),
expanded AS (
    SELECT u.*, g.godson
    FROM users u
    LEFT JOIN LATERAL (SELECT unnest(list_distinct(list_transform(u.godsons, lambda x: x.value))) AS godson) g ON TRUE
),
phones AS (
    SELECT *,
           CASE WHEN phone IS NULL OR phone = '' THEN NULL
                WHEN starts_with(phone, '+') THEN replace(phone, ' ', '')
                ELSE '+33' || trim(substr(replace(phone, ' ', ''), 2, 10), '/')
           END AS normalized,
           coalesce(substr(phone, 1, 2) IN ('01', '02', '03', '04', '05', '08', '09'), FALSE) AS landline
    FROM expanded
)
SELECT _id AS user_id, godson, customer, formula, firstname, lastname, role, email, godfather,
       CAST(createdat AS DATE) AS created_date,
       CASE WHEN landline THEN normalized END AS phone_landline,
       CASE WHEN NOT landline THEN normalized END AS phone_mobile
FROM phones
